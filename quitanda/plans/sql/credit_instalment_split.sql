-- uses: labelled_card_payments
SELECT tipo, count(*) AS transacoes, round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS pct
FROM labelled_card_payments
GROUP BY tipo
ORDER BY transacoes DESC, tipo
