-- uses: exact_items, translate_categories
WITH sold AS (SELECT * FROM exact_items JOIN translate_categories USING (product_id))
SELECT
    category_en AS categoria,
    count(*) AS item_rows,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price_amount), 0)::DOUBLE AS revenue,
    coalesce(sum(freight_amount), 0)::DOUBLE AS freight,
    count(*) FILTER (frete_alto) AS high_freight_items,
    any_value(score) AS mean_score
FROM sold
LEFT JOIN (
    SELECT category_en, avg(review_score) AS score
    FROM (SELECT DISTINCT category_en, order_id FROM sold)
    JOIN order_reviews USING (order_id)
    GROUP BY category_en
) USING (category_en)
GROUP BY category_en
