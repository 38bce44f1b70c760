WITH links (child_table, column_name) AS (
    VALUES ('order_payments', 'order_id'), ('order_reviews', 'order_id'), ('order_items', 'order_id'),
        ('market_orders', 'customer_id'), ('order_items', 'product_id'), ('order_items', 'seller_id'),
        ('market_products', 'product_category_name')
),
children (child_table, column_name, id) AS (
    SELECT 'order_payments', 'order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM order_reviews
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'market_orders', 'customer_id', customer_id FROM market_orders
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items
    UNION ALL SELECT 'market_products', 'product_category_name', product_category_name FROM market_products
),
parents (column_name, id) AS (
    SELECT 'order_id', order_id FROM market_orders
    UNION SELECT 'customer_id', customer_id FROM market_customers
    UNION SELECT 'product_id', product_id FROM market_products
    UNION SELECT 'seller_id', seller_id FROM market_sellers
    UNION SELECT 'product_category_name', product_category_name FROM category_translation
),
matched AS (
    SELECT c.*, p.id AS parent_id FROM children c LEFT JOIN parents p USING (column_name, id)
)
SELECT
    l.child_table,
    l.column_name,
    count(m.child_table) AS child_rows,
    count(m.child_table) - count(m.id) AS null_rows,
    count(m.id) - count(parent_id) AS orphan_rows,
    (SELECT count(id) FROM parents p WHERE p.column_name = l.column_name) - count(DISTINCT parent_id) AS unused_keys
FROM links l
LEFT JOIN matched m USING (child_table, column_name)
GROUP BY l.child_table, l.column_name
