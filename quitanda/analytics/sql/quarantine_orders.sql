-- uses: recorded_orders
WITH raw_times AS (
    UNPIVOT market_orders ON COLUMNS('_(timestamp|at|date)$') INTO NAME step VALUE text
),
times AS (
    SELECT *, list_position([
        'order_purchase_timestamp', 'order_approved_at',
        'order_delivered_carrier_date', 'order_delivered_customer_date'
    ], step) AS place
    FROM (UNPIVOT recorded_orders ON COLUMNS('_(timestamp|at|date)$') INTO NAME step VALUE moment)
)
SELECT order_id, 'unreadable_time' AS rule FROM raw_times ANTI JOIN times USING (order_id, step)
UNION
SELECT order_id, 'missing_required' FROM recorded_orders
WHERE customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL
UNION
SELECT order_id, 'delivered_without_date' FROM recorded_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION
SELECT order_id, 'steps_out_of_order' FROM times earlier JOIN times later USING (order_id)
WHERE earlier.place < later.place AND later.moment < earlier.moment
