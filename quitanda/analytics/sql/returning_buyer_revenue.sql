-- uses: purchases, exact_payments
SELECT
    ano_mes,
    count(DISTINCT customer_unique_id) AS buyers,
    count(DISTINCT customer_unique_id) FILTER (ano_mes > first_month) AS returning_buyers,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (ano_mes > first_month), 0)::DOUBLE AS returning_revenue,
    100 * returning_revenue / nullif(revenue, 0) AS returning_pct
FROM purchases
JOIN (SELECT customer_unique_id, min(ano_mes) AS first_month FROM purchases GROUP BY ALL)
    USING (customer_unique_id)
LEFT JOIN exact_payments USING (order_id)
GROUP BY ano_mes
