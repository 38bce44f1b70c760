-- uses: purchases
SELECT
    order_id,
    customer_unique_id,
    row_number() OVER history AS order_number,
    lag(order_id) OVER history AS previous_order_id,
    date_diff('second', lag(order_purchase_timestamp) OVER history, order_purchase_timestamp) // 86400 AS gap_days
FROM purchases
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
QUALIFY order_number > 1
