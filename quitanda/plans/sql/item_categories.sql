-- uses: enriched_items
SELECT order_id, product_id, price, category_en FROM enriched_items
