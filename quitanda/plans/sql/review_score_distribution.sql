SELECT review_score AS nota, count(*) AS qtd, round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS pct
FROM order_reviews
WHERE review_score IS NOT NULL
GROUP BY nota
ORDER BY nota DESC
