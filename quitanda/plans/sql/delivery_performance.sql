-- uses: delivered_orders
SELECT
    count(*) AS total_pedidos_entregues,
    count(*) FILTER (NOT entregue_atrasado) AS entregues_no_prazo,
    count(*) FILTER (entregue_atrasado) AS entregues_atrasados,
    round_even(10000 * entregues_atrasados / nullif(count(*), 0), 0) / 100 AS pct_atrasados,
    round_even(10 * sum(atraso_dias) FILTER (entregue_atrasado) / entregues_atrasados, 0) / 10 AS atraso_medio_dias
FROM delivered_orders
