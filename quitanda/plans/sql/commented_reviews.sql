-- uses: clean_reviews
SELECT * FROM clean_reviews WHERE review_comment_message <> 'Sem comentário'
