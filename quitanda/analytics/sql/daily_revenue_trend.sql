-- uses: dated_orders, exact_payments
WITH sales AS (
    SELECT order_purchase_timestamp::DATE AS bought, count(DISTINCT order_id) AS paid, sum(amount) AS amount
    FROM exact_payments
    JOIN dated_orders USING (order_id)
    GROUP BY bought
)
SELECT
    purchase_date,
    coalesce(sum(paid) FILTER (bought = purchase_date), 0)::BIGINT AS pedidos,
    coalesce(sum(amount) FILTER (bought = purchase_date), 0)::DOUBLE AS receita,
    coalesce(sum(amount) FILTER (bought > purchase_date - 7), 0) / 7 AS receita_7d_mean,
    coalesce(sum(amount) FILTER (bought >= DATE '2017-01-01'), 0)::DOUBLE AS receita_to_date
FROM (SELECT unnest(generate_series(DATE '2017-01-01', DATE '2018-08-31', INTERVAL 1 DAY))::DATE AS purchase_date)
LEFT JOIN sales ON bought <= purchase_date
GROUP BY purchase_date
