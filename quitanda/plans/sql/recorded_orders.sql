SELECT
    order_id,
    customer_id,
    order_status,
    CASE
        WHEN regexp_full_match(COLUMNS('.*_(timestamp|at|date)$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND COLUMNS('.*_(timestamp|at|date)$') >= '0001'
        THEN try_strptime(COLUMNS('.*_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S')
    END AS '\0'
FROM market_orders
