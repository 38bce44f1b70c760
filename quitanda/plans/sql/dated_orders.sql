-- uses: recorded_orders
SELECT
    *,
    strftime(order_purchase_timestamp, '%Y-%m') AS ano_mes,
    coalesce(order_status = 'delivered', false) AS is_delivered,
    coalesce(order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 24 HOUR, false) AS is_late
FROM recorded_orders
LEFT JOIN market_customers USING (customer_id)
