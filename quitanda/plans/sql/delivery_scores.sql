-- uses: late_flags
SELECT late_flags.*, review_score FROM late_flags LEFT JOIN order_reviews USING (order_id)
