-- uses: exact_items, translate_categories, dated_orders
SELECT
    estado,
    (row_number() OVER (PARTITION BY estado ORDER BY amount DESC, categoria))::INTEGER AS place,
    categoria,
    amount::DOUBLE AS revenue,
    100 * amount / nullif(sum(amount) OVER (PARTITION BY estado), 0) AS share_pct
FROM (
    SELECT customer_state AS estado, category_en AS categoria, coalesce(sum(price_amount), 0) AS amount
    FROM exact_items
    JOIN translate_categories USING (product_id)
    JOIN dated_orders USING (order_id)
    WHERE customer_state IS NOT NULL
    GROUP BY estado, categoria
)
QUALIFY place <= 10
