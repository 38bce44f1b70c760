-- uses: dated_orders
SELECT ano_mes, count(*) AS pedidos FROM dated_orders WHERE ano_mes IS NOT NULL GROUP BY ano_mes ORDER BY ano_mes
