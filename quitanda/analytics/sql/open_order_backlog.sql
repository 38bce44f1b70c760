-- uses: dated_orders
SELECT
    backlog_date,
    count(order_id) AS open_orders,
    count(order_id) FILTER (order_estimated_delivery_date::DATE <= backlog_date) AS overdue_orders
FROM (SELECT unnest(generate_series(DATE '2017-01-01', DATE '2018-08-31', INTERVAL 1 DAY))::DATE AS backlog_date)
LEFT JOIN (
    SELECT * FROM dated_orders
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
        AND NOT (is_delivered AND order_delivered_customer_date IS NULL)
)
    ON order_purchase_timestamp::DATE <= backlog_date
    AND backlog_date < coalesce(order_delivered_customer_date::DATE, DATE 'infinity')
GROUP BY backlog_date
