-- uses: recorded_orders
SELECT
    count(order_approved_at - order_purchase_timestamp) AS orders_measured,
    median(date_diff('second', order_purchase_timestamp, order_approved_at)) / 3600 AS median_lag_hours,
    count(*) FILTER (order_status = 'delivered' AND order_approved_at IS NULL) AS orders_to_repair
FROM recorded_orders
