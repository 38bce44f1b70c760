SELECT
    customer_state AS estado,
    count(*) AS pedidos,
    round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS pct
FROM market_orders
JOIN market_customers USING (customer_id)
WHERE customer_state IS NOT NULL
GROUP BY estado
ORDER BY pedidos DESC, estado
