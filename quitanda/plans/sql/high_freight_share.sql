-- uses: exact_items
SELECT frete_alto, count(*) AS qtd_itens, round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS pct
FROM exact_items
GROUP BY frete_alto
ORDER BY qtd_itens DESC, frete_alto
