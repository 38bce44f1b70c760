-- uses: clean_reviews
SELECT review_id, review_comment_title, review_comment_message FROM clean_reviews
