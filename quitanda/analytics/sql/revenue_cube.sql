-- uses: dated_orders, exact_payments
SELECT
    grouping(ano_mes, customer_state, payment_type)::INTEGER AS rolled_up,
    ano_mes,
    customer_state AS estado,
    payment_type,
    count(*) AS payment_rows,
    count(DISTINCT order_id) AS pedidos,
    coalesce(sum(amount), 0)::DOUBLE AS receita
FROM exact_payments
JOIN dated_orders USING (order_id)
GROUP BY CUBE (ano_mes, customer_state, payment_type)
HAVING count(*) > 0
