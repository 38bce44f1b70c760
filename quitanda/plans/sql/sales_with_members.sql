-- uses: recorded_orders, translate_categories
-- The numbering of the members is free, so the keys are left out.
SELECT
    items.order_id,
    order_item_id,
    order_purchase_timestamp::DATE AS purchase_date,
    products.product_id,
    category_en,
    sellers.seller_id,
    seller_state,
    customers.customer_id,
    customer_state,
    price,
    freight_value
FROM order_items AS items
LEFT JOIN recorded_orders AS orders ON orders.order_id = items.order_id
LEFT JOIN translate_categories AS products ON products.product_id = items.product_id
LEFT JOIN (SELECT DISTINCT * FROM market_sellers) AS sellers ON sellers.seller_id = items.seller_id
LEFT JOIN market_customers AS customers ON customers.customer_id = orders.customer_id
