-- uses: enriched_items
-- CSV has one spelling for empty text and for null.
SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(product_id, '') AS product_id,
    nullif(category_en, '') AS category_en
)
FROM enriched_items
