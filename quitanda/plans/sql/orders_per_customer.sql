SELECT customer_unique_id, count(DISTINCT order_id) AS order_count, order_count > 1 AS is_repeat
FROM market_orders
JOIN market_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
