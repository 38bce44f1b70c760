-- uses: recorded_orders, delivered_orders
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date, lead_time_dias
FROM delivered_orders
JOIN recorded_orders USING (order_id)
