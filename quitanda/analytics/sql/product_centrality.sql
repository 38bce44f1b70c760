-- uses: basket_overlaps
WITH RECURSIVE nodes AS (
    SELECT product_a AS product_id, count(*) AS neighbours, sum(orders_together) AS strength, count(*) OVER () AS n
    FROM basket_overlaps
    GROUP BY product_a
),
walk (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, product_b, 0.15::DOUBLE / n + 0.85 * sum(score * orders_together / strength)
    FROM walk
    JOIN nodes USING (product_id)
    JOIN basket_overlaps ON product_a = product_id
    WHERE iteration < 20
    GROUP BY iteration, product_b, n
)
SELECT product_id, neighbours, score FROM walk JOIN nodes USING (product_id) WHERE iteration = 20
