-- uses: recorded_orders, delivered_orders
SELECT order_id, order_estimated_delivery_date, order_delivered_customer_date, atraso_dias
FROM delivered_orders
JOIN recorded_orders USING (order_id)
