-- uses: category_ranking, exact_items
SELECT *, round_even(10000 * "receita_R$" / (SELECT nullif(sum(price_amount), 0) FROM exact_items), 0) / 100 AS pct
FROM category_ranking
ORDER BY "receita_R$" DESC, categoria
LIMIT 10
