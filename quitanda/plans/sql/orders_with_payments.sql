-- uses: recorded_orders, order_values
SELECT * FROM recorded_orders JOIN order_values USING (order_id)
