WITH counts AS (
    SELECT *, count(*) AS row_count, lower(trim(code, ' ')) AS plain
    FROM (
        SELECT 'market_orders', 'order_status', order_status FROM market_orders
        UNION ALL SELECT 'order_payments', 'payment_type', payment_type FROM order_payments
        UNION ALL SELECT 'market_customers', 'customer_state', customer_state FROM market_customers
        UNION ALL SELECT 'market_customers', 'customer_city', customer_city FROM market_customers
        UNION ALL SELECT 'market_sellers', 'seller_state', seller_state FROM market_sellers
        UNION ALL SELECT 'market_sellers', 'seller_city', seller_city FROM market_sellers
        UNION ALL SELECT 'market_products', 'product_category_name', product_category_name FROM market_products
    ) cells (table_name, column_name, code)
    GROUP BY table_name, column_name, code
)
SELECT table_name, column_name, code, row_count, usual_code
FROM counts
JOIN (
    SELECT table_name, column_name, plain, first(code ORDER BY row_count DESC, code) AS usual_code
    FROM counts
    GROUP BY table_name, column_name, plain
) USING (table_name, column_name, plain)
WHERE code <> usual_code
