-- uses: dated_orders
SELECT order_purchase_timestamp::DATE AS purchase_date, customer_state AS estado, count(*) AS pedidos
FROM dated_orders
WHERE order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL
GROUP BY purchase_date, estado
