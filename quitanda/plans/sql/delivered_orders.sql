-- uses: dated_orders
SELECT
    order_id,
    customer_id,
    floor(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400)::BIGINT
        AS lead_time_dias,
    floor(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400)::BIGINT
        AS atraso_dias,
    is_late AS entregue_atrasado
FROM dated_orders
WHERE is_delivered
