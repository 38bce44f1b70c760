-- uses: clean_products
SELECT * EXCLUDE (product_category_name) FROM clean_products
