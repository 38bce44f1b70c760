-- uses: clean_orders
SELECT order_id, order_status, order_purchase_timestamp, order_approved_at FROM clean_orders
