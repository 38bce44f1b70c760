-- uses: dated_orders
SELECT order_id, order_purchase_timestamp, ano_mes FROM dated_orders
