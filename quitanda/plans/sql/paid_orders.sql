-- uses: dated_orders, exact_payments
SELECT order_id, order_status, ano_mes, count(*) AS payment_rows, coalesce(sum(amount), 0)::DOUBLE AS payment_value
FROM dated_orders
JOIN exact_payments USING (order_id)
GROUP BY order_id, order_status, ano_mes
