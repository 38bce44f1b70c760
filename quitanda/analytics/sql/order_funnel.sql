-- uses: dated_orders
SELECT
    ano_mes,
    count(*) AS placed,
    count(*) FILTER (step >= 1) AS approved,
    count(*) FILTER (step >= 2) AS handed_over,
    count(*) FILTER (step >= 3) AS delivered,
    count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS abandoned
FROM (
    SELECT
        *,
        CASE
            WHEN is_delivered OR order_delivered_customer_date IS NOT NULL THEN 3
            WHEN order_delivered_carrier_date IS NOT NULL THEN 2
            WHEN order_approved_at IS NOT NULL THEN 1
        END AS step
    FROM dated_orders
)
WHERE ano_mes IS NOT NULL
GROUP BY ano_mes
