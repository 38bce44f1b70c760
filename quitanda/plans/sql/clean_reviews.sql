SELECT * REPLACE (
    coalesce(review_comment_title, 'Sem título') AS review_comment_title,
    coalesce(review_comment_message, 'Sem comentário') AS review_comment_message
)
FROM order_reviews
