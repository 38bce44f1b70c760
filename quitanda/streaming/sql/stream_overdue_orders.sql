-- uses: latest_changes
SELECT
    order_id,
    order_status,
    updated_at,
    CASE
        WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND order_estimated_delivery_date >= '0001'
        THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')
    END AS estimated_at,
    (SELECT count(DISTINCT update_id) FROM order_updates u WHERE u.order_id = latest.order_id) AS update_count,
    coalesce((SELECT max(updated_at) FROM order_updates) >= estimated_at + INTERVAL 24 HOUR, false)
        AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable') AS overdue
FROM latest_changes latest
