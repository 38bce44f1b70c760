-- uses: exact_items, dated_orders
WITH served AS (
    SELECT DISTINCT seller_id, order_id, is_delivered, is_late FROM order_items JOIN dated_orders USING (order_id)
)
SELECT
    seller_id,
    (SELECT count(*) FROM exact_items i WHERE i.seller_id = s.seller_id) AS item_rows,
    (SELECT coalesce(sum(price_amount), 0)::DOUBLE FROM exact_items i WHERE i.seller_id = s.seller_id) AS revenue,
    (SELECT count(*) FROM served o WHERE o.seller_id = s.seller_id) AS order_count,
    (SELECT count(*) FROM served o WHERE o.seller_id = s.seller_id AND is_delivered) AS delivered_orders,
    (SELECT count(*) FROM served o WHERE o.seller_id = s.seller_id AND is_delivered AND is_late) AS late_orders,
    (
        SELECT avg(review_score) FROM served o JOIN order_reviews USING (order_id) WHERE o.seller_id = s.seller_id
    ) AS mean_score
FROM (SELECT DISTINCT seller_id FROM market_sellers) s
