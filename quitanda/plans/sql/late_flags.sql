-- uses: delivered_orders
SELECT order_id, atraso_dias, entregue_atrasado FROM delivered_orders
