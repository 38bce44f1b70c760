-- uses: clean_orders, delivered_orders
SELECT clean_orders.*, lead_time_dias, atraso_dias, entregue_atrasado
FROM clean_orders
JOIN delivered_orders USING (order_id)
