SELECT
    product_id,
    coalesce(product_category_name, 'sem_categoria') AS product_category_name,
    coalesce(COLUMNS('.*_(lenght|qty|g|cm)$'), median(COLUMNS('.*_(lenght|qty|g|cm)$')) OVER ()) AS '\0'
FROM market_products
