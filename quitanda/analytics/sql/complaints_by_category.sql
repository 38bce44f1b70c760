-- uses: classify_complaints, translate_categories
SELECT
    category_en AS categoria,
    motivo,
    count(*) AS qtd,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY category_en) AS share_pct
FROM classify_complaints
JOIN (
    SELECT DISTINCT order_id, category_en FROM order_items JOIN translate_categories USING (product_id)
) USING (order_id)
GROUP BY category_en, motivo
