-- uses: dated_orders, delivered_orders
SELECT
    ano_mes,
    CASE
        WHEN order_delivered_carrier_date > last_limit THEN 'seller'
        WHEN order_delivered_carrier_date <= last_limit THEN 'carrier'
        ELSE 'unknown'
    END AS cause,
    count(*) AS late_orders,
    avg(atraso_dias) AS mean_delay_days
FROM dated_orders
JOIN delivered_orders USING (order_id)
LEFT JOIN (
    SELECT order_id, max(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S')) AS last_limit
    FROM order_items
    WHERE regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND shipping_limit_date >= '0001'
    GROUP BY order_id
) USING (order_id)
WHERE is_late AND ano_mes IS NOT NULL
GROUP BY ano_mes, cause
