-- uses: delivered_orders
SELECT order_id, if(entregue_atrasado, 'Atrasado', 'No Prazo') AS status FROM delivered_orders
