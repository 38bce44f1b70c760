SELECT order_status, count(*) AS pedidos
FROM market_orders
WHERE order_status IS NOT NULL
GROUP BY order_status
ORDER BY pedidos DESC, order_status
