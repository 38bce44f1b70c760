-- uses: exact_items, translate_categories
SELECT
    category_en AS categoria,
    round_even(100 * coalesce(sum(price_amount), 0) / count(*), 0) / 100 AS receita_por_item,
    round_even(10000 * coalesce(sum(freight_amount), 0) / nullif(sum(price_amount), 0), 0) / 100 AS pct_frete
FROM exact_items
JOIN translate_categories USING (product_id)
GROUP BY categoria
