SELECT * REPLACE (
    coalesce(review_comment_title, 'Sem título') AS review_comment_title,
    coalesce(review_comment_message, 'Sem comentário') AS review_comment_message
)
FROM (SELECT DISTINCT * FROM order_reviews WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5)
