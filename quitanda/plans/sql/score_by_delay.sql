-- uses: delivered_orders
SELECT atraso_dias, round_even(100 * sum(review_score) / count(review_score), 0) / 100 AS nota_media
FROM delivered_orders
JOIN order_reviews USING (order_id)
WHERE atraso_dias IS NOT NULL
GROUP BY atraso_dias
