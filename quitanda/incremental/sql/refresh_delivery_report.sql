-- uses: latest_changes, upsert_orders, dated_orders
WITH parsed AS (
    SELECT
        order_id,
        order_status,
        CASE
            WHEN regexp_full_match(COLUMNS('.*_(timestamp|date)$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND COLUMNS('.*_(timestamp|date)$') >= '0001'
            THEN try_strptime(COLUMNS('.*_(timestamp|date)$'), '%Y-%m-%d %H:%M:%S')
        END AS '\0'
    FROM upsert_orders
),
current_orders AS (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS ano_mes FROM parsed),
touched AS (
    SELECT ano_mes FROM dated_orders SEMI JOIN latest_changes USING (order_id)
    UNION
    SELECT ano_mes FROM current_orders SEMI JOIN latest_changes USING (order_id)
)
SELECT
    ano_mes,
    count(*) AS order_count,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    count(*) FILTER (
        order_status = 'delivered'
        AND order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 24 HOUR
    ) AS late_orders,
    ano_mes IN (SELECT ano_mes FROM touched WHERE ano_mes IS NOT NULL) AS refreshed
FROM current_orders
WHERE ano_mes IS NOT NULL
GROUP BY ano_mes
