-- uses: classify_complaints
SELECT period_start, motivo, count(*) AS qtd
FROM (
    SELECT
        motivo,
        try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')::DATE - unnest(range(7))::INTEGER AS period_start
    FROM order_reviews
    JOIN (SELECT DISTINCT review_comment_message, motivo FROM classify_complaints) USING (review_comment_message)
    WHERE review_score = 1
        AND regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND review_answer_timestamp >= '0001'
)
WHERE period_start IS NOT NULL
GROUP BY period_start, motivo
