-- uses: recorded_orders
SELECT
    order_id,
    floor(date_diff('second', order_purchase_timestamp, order_estimated_delivery_date) / 86400)::BIGINT
        AS promised_days
FROM recorded_orders
