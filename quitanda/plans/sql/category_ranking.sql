-- uses: exact_items, translate_categories
SELECT category_en AS categoria, coalesce(sum(price_amount), 0)::DOUBLE AS "receita_R$"
FROM exact_items
JOIN translate_categories USING (product_id)
GROUP BY categoria
ORDER BY "receita_R$" DESC, categoria
