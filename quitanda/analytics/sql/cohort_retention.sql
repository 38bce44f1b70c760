-- uses: purchases
WITH members AS (
    SELECT customer_unique_id, min(ano_mes) AS cohort_month, count(*) OVER (PARTITION BY min(ano_mes)) AS cohort_size
    FROM purchases
    GROUP BY customer_unique_id
)
SELECT
    cohort_month,
    date_diff('month', (cohort_month || '-01')::DATE, (ano_mes || '-01')::DATE)::INTEGER AS months_since,
    count(DISTINCT customer_unique_id) AS active_people,
    cohort_size,
    100 * active_people / cohort_size AS retention_pct
FROM purchases
JOIN members USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
