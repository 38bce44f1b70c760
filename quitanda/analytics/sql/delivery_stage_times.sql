-- uses: dated_orders
SELECT
    ano_mes,
    stage,
    count(*) AS order_count,
    quantile_cont(seconds / 3600, 0.5) AS median_hours,
    quantile_cont(seconds / 3600, 0.9) AS p90_hours
FROM (
    UNPIVOT (
        SELECT
            ano_mes,
            date_diff('second', order_purchase_timestamp, order_approved_at) AS approval,
            date_diff('second', order_approved_at, order_delivered_carrier_date) AS handling,
            date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) AS transit
        FROM dated_orders
        WHERE ano_mes IS NOT NULL
    ) ON approval, handling, transit INTO NAME stage VALUE seconds
)
GROUP BY ano_mes, stage
