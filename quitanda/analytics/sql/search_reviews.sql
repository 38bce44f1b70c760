SELECT review_id, order_id, review_score, review_comment_message
FROM order_reviews
WHERE regexp_matches(review_comment_message, 'não recebi|não chegou|entrega|atras|demorou|prazo', 'i')
