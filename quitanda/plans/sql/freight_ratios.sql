-- uses: exact_items
SELECT order_id, order_item_id, price, freight_value, freight_ratio FROM exact_items
