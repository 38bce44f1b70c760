-- uses: revenue_history
SELECT *, round_even(round(receita * 100) / pedidos, 0) / 100 AS ticket_medio
FROM revenue_history
WHERE ano_mes BETWEEN '2017-01' AND '2018-08'
ORDER BY ano_mes
