-- uses: exact_items
SELECT order_id, order_item_id, freight_ratio, frete_alto FROM exact_items
