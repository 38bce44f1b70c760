-- uses: recorded_orders
SELECT order_id, date_diff('second', order_purchase_timestamp, order_approved_at) / 3600 AS approval_lag_hours
FROM recorded_orders
