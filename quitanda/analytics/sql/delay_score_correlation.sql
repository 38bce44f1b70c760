-- uses: delivery_scores
SELECT
    count(*) AS pair_count,
    CASE
        WHEN count(DISTINCT atraso_dias) > 1 AND count(DISTINCT review_score) > 1
        THEN corr(review_score, atraso_dias)
    END AS correlation,
    CASE WHEN count(DISTINCT atraso_dias) > 1 THEN regr_slope(review_score, atraso_dias) END AS score_per_day
FROM delivery_scores
WHERE atraso_dias IS NOT NULL AND review_score IS NOT NULL
