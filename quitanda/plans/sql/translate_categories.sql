-- uses: clean_products
SELECT
    product_id,
    product_category_name,
    coalesce(product_category_name_english, 'uncategorized') AS category_en
FROM clean_products
LEFT JOIN (
    SELECT * FROM category_translation
    QUALIFY line_no = max(line_no) OVER (PARTITION BY product_category_name)
) USING (product_category_name)
