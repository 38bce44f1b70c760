-- uses: lateness_labels
SELECT status, count(*) AS review_count, round_even(100 * sum(review_score) / count(*), 0) / 100 AS nota_media
FROM lateness_labels
JOIN order_reviews USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY status
