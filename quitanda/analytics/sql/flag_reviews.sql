SELECT
    review_id,
    order_id,
    review_score,
    coalesce(regexp_matches(review_comment_message, 'não recebi|não chegou|entrega|atras|demorou|prazo', 'i'), false)
        AS is_match
FROM order_reviews
