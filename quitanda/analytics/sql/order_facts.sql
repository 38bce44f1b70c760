-- uses: dated_orders, exact_items, paid_orders
SELECT
    order_id,
    o.ano_mes,
    o.order_status,
    customer_state,
    coalesce(i.item_rows, 0) AS item_rows,
    coalesce(i.price, 0)::DOUBLE AS item_value,
    coalesce(i.freight, 0)::DOUBLE AS freight_value,
    coalesce(p.payment_rows, 0) AS payment_rows,
    coalesce(p.payment_value, 0) AS payment_value,
    coalesce(r.review_rows, 0) AS review_rows,
    mean_score
FROM dated_orders o
LEFT JOIN (
    SELECT order_id, count(*) AS item_rows, sum(price_amount) AS price, sum(freight_amount) AS freight
    FROM exact_items GROUP BY order_id
) i USING (order_id)
LEFT JOIN paid_orders p USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS review_rows, avg(review_score) AS mean_score FROM order_reviews GROUP BY order_id
) r USING (order_id)
