-- uses: classify_complaints
SELECT motivo, count(*) AS qtd, round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS pct
FROM classify_complaints
GROUP BY motivo
ORDER BY qtd DESC, motivo
