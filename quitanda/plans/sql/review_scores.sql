SELECT order_id, review_score FROM order_reviews
