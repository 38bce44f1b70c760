-- uses: basket_members, basket_overlaps
WITH RECURSIVE lowest (product_id, group_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM basket_members
    UNION ALL
    SELECT product_b, min(changed.group_id)
    FROM lowest changed
    JOIN basket_overlaps ON product_a = changed.product_id AND orders_together >= 2
    JOIN recurring.lowest known ON known.product_id = product_b
    WHERE changed.group_id < known.group_id
    GROUP BY product_b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
