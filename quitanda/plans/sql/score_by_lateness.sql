-- uses: lateness_labels
SELECT status, round_even(100 * sum(review_score) / count(review_score), 0) / 100 AS nota_media
FROM lateness_labels
LEFT JOIN order_reviews USING (order_id)
GROUP BY status
ORDER BY status DESC
