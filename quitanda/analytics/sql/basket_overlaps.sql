-- uses: basket_members
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
FROM basket_members a
JOIN basket_members b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY product_a, product_b
