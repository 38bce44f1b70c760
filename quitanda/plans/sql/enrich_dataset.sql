-- uses: dated_orders, exact_items, translate_categories, delivered_orders, master_table
SELECT 'orders' AS table_name, count(*) AS row_count, count(DISTINCT ano_mes) AS check_count FROM dated_orders
UNION ALL
SELECT 'items', count(*), count(*) FILTER (frete_alto) FROM exact_items
UNION ALL
SELECT 'products', count(*), count(*) FILTER (category_en = 'uncategorized') FROM translate_categories
UNION ALL
SELECT 'delivered', count(*), count(*) FILTER (entregue_atrasado) FROM delivered_orders
UNION ALL
SELECT 'mestre', count(*), count(*) FILTER (review_score IS NOT NULL AND customer_state IS NOT NULL)
FROM master_table
