-- uses: dated_orders
SELECT order_id, order_status, order_purchase_timestamp, ano_mes
FROM dated_orders
WHERE ano_mes BETWEEN '2017-01' AND '2018-08'
