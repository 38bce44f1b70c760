SELECT customer_id, order_id, order_status, c.* EXCLUDE (customer_id)
FROM market_orders
JOIN market_customers c USING (customer_id)
