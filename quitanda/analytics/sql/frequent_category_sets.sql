-- uses: translate_categories
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category_en
    FROM order_items
    JOIN translate_categories USING (product_id)
    WHERE order_id IS NOT NULL
),
baskets AS (SELECT order_id, count(*) OVER () AS n FROM members GROUP BY order_id),
found (order_id, n, listed) AS (
    SELECT order_id, n, []::VARCHAR[] FROM baskets
    UNION ALL
    SELECT order_id, n, list_append(listed, category_en)
    FROM found
    JOIN members USING (order_id)
    WHERE len(listed) = 0 OR category_en > listed[-1]
    QUALIFY count(*) OVER (PARTITION BY listed, category_en) >= greatest(3, n / 1000)
)
SELECT
    array_to_string(listed, '|') AS categories,
    len(listed)::INTEGER AS set_size,
    count(*) AS order_count,
    count(*) / n AS support
FROM found
WHERE len(listed) > 0
GROUP BY listed, n
