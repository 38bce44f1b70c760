-- uses: dated_orders
SELECT * FROM dated_orders WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
