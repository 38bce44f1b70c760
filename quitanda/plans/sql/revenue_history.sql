-- uses: dated_orders, exact_payments
SELECT ano_mes, count(DISTINCT order_id) AS pedidos, coalesce(sum(amount), 0)::DOUBLE AS receita
FROM dated_orders
JOIN exact_payments USING (order_id)
WHERE ano_mes IS NOT NULL
GROUP BY ano_mes
