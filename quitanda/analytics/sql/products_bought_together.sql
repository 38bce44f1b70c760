-- uses: basket_members, basket_overlaps
WITH sales AS (SELECT product_id, count(*) AS baskets FROM basket_members GROUP BY product_id)
SELECT
    basket_overlaps.*,
    a.baskets AS orders_a,
    b.baskets AS orders_b,
    orders_together * (SELECT count(DISTINCT order_id) FROM basket_members) / (orders_a * orders_b) AS lift
FROM basket_overlaps
JOIN sales a ON a.product_id = product_a
JOIN sales b ON b.product_id = product_b
WHERE product_a < product_b AND orders_together >= 2
