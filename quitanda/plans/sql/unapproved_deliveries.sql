-- uses: recorded_orders
SELECT * FROM recorded_orders WHERE order_status = 'delivered' AND order_approved_at IS NULL
