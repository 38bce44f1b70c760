-- uses: delivered_table
SELECT delivered_table.*, review_score, customer_state, customer_unique_id
FROM delivered_table
LEFT JOIN order_reviews USING (order_id)
LEFT JOIN market_customers USING (customer_id)
