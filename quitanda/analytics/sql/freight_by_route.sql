-- uses: exact_items, dated_orders
SELECT
    seller_state,
    customer_state,
    count(*) AS item_rows,
    coalesce(sum(price_amount), 0)::DOUBLE AS revenue,
    coalesce(sum(freight_amount), 0)::DOUBLE AS freight,
    avg(freight_value) AS mean_freight,
    100 * count(*) FILTER (frete_alto) / count(*) AS high_freight_pct
FROM exact_items
JOIN (SELECT DISTINCT * FROM market_sellers) USING (seller_id)
JOIN dated_orders USING (order_id)
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
