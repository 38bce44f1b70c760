-- uses: dated_orders, exact_payments
WITH revenue AS (
    SELECT
        customer_state AS estado,
        date_trunc('month', order_purchase_timestamp) AS month,
        coalesce(sum(amount), 0) AS amount
    FROM exact_payments
    JOIN dated_orders USING (order_id)
    WHERE customer_state IS NOT NULL AND ano_mes IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT estado, unnest(generate_series(DATE '2017-01-01', DATE '2018-08-01', INTERVAL 1 MONTH)) AS month
    FROM (SELECT DISTINCT estado FROM revenue)
)
SELECT
    g.estado,
    strftime(g.month, '%Y-%m') AS ano_mes,
    coalesce(r.amount, 0)::DOUBLE AS receita,
    100 * (coalesce(r.amount, 0) - m.amount) / nullif(m.amount, 0) AS month_growth_pct,
    100 * (coalesce(r.amount, 0) - y.amount) / nullif(y.amount, 0) AS year_growth_pct
FROM grid g
LEFT JOIN revenue r ON r.estado = g.estado AND r.month = g.month
LEFT JOIN revenue m ON m.estado = g.estado AND m.month = g.month - INTERVAL 1 MONTH
LEFT JOIN revenue y ON y.estado = g.estado AND y.month = g.month - INTERVAL 12 MONTH
