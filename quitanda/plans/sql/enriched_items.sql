-- uses: exact_items, translate_categories
SELECT order_id, order_item_id, product_id, price, freight_value, freight_ratio, frete_alto, category_en
FROM exact_items
LEFT JOIN translate_categories USING (product_id)
