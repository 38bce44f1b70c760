WITH all_rows AS (
    SELECT 'market_orders' AS table_name, to_json(t) AS cells FROM market_orders t
    UNION ALL SELECT 'order_payments', to_json(t) FROM order_payments t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM order_reviews t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
    UNION ALL SELECT 'market_customers', to_json(t) FROM market_customers t
    UNION ALL SELECT 'market_products', to_json(t) FROM market_products t
    UNION ALL SELECT 'market_sellers', to_json(t) FROM market_sellers t
    UNION ALL SELECT 'category_translation', to_json(t) FROM category_translation t
),
counted AS (
    SELECT *, len(list_filter(json_extract_string(cells, '$.*'), lambda cell: cell IS NULL)) AS missing
    FROM all_rows
)
SELECT
    table_name,
    count(cells) AS row_count,
    column_count,
    coalesce(sum(missing), 0)::BIGINT AS null_cells,
    count(*) FILTER (missing > 0) AS rows_with_null,
    count(cells) - count(DISTINCT cells) AS repeated_rows
FROM (
    VALUES ('market_orders', 8), ('order_payments', 5), ('order_reviews', 7), ('order_items', 7),
        ('market_customers', 5), ('market_products', 9), ('market_sellers', 4), ('category_translation', 3)
) widths (table_name, column_count)
LEFT JOIN counted USING (table_name)
GROUP BY table_name, column_count
