-- uses: clean_products
SELECT product_id, product_category_name FROM clean_products
