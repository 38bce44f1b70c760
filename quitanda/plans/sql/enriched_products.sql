-- uses: clean_products, translate_categories
SELECT clean_products.*, category_en FROM clean_products JOIN translate_categories USING (product_id)
