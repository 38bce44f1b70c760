-- uses: recorded_orders
SELECT
    order_id,
    order_approved_at,
    order_purchase_timestamp + to_milliseconds((
        SELECT median(date_diff('millisecond', order_purchase_timestamp, order_approved_at))::BIGINT
        FROM recorded_orders
    )) AS expected_approval_at
FROM recorded_orders
