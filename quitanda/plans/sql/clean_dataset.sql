-- uses: clean_orders, clean_reviews, clean_products, median_approval_lag
WITH raw_nulls AS (
    SELECT 'market_orders' AS table_name, count(*) - count(COLUMNS('.*')) AS '\0' FROM market_orders
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, count(*) - count(COLUMNS('.*')) AS '\0' FROM order_reviews
    UNION ALL BY NAME
    SELECT 'market_products' AS table_name, count(*) - count(COLUMNS('.*')) AS '\0' FROM market_products
),
clean_nulls AS (
    SELECT 'market_orders' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS('.*')) AS '\0'
    FROM clean_orders
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS('.*')) AS '\0'
    FROM clean_reviews
    UNION ALL BY NAME
    SELECT 'market_products' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS('.*')) AS '\0'
    FROM clean_products
),
medians AS (
    SELECT
        median(COLUMNS('.*_(lenght|qty|g|cm)$')) AS '\0',
        (SELECT median_lag_hours FROM median_approval_lag) AS order_approved_at
    FROM market_products
)
SELECT table_name, column_name, row_count, nulls_before, nulls_after, fill_median
FROM (UNPIVOT raw_nulls ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE nulls_before)
JOIN (UNPIVOT clean_nulls ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE nulls_after)
    USING (table_name, column_name)
LEFT JOIN (UNPIVOT medians ON COLUMNS(*) INTO NAME column_name VALUE fill_median) USING (column_name)
