-- uses: exact_items
SELECT seller_id, coalesce(sum(price_amount), 0)::DOUBLE AS "receita_R$"
FROM exact_items
WHERE seller_id IS NOT NULL
GROUP BY seller_id
ORDER BY "receita_R$" DESC, seller_id
LIMIT 10
