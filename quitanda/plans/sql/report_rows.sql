-- uses: gmv_summary, monthly_revenue, payment_mix, credit_instalment_split, long_receivables
-- uses: review_score_distribution, score_by_lateness, delivery_performance, high_freight_share
-- uses: top_categories, repeat_purchase_rate, orders_by_state, complaint_reasons
SELECT 'A_gmv' AS report, 1 AS row_no, to_json(t) AS cells FROM gmv_summary t
UNION ALL
SELECT 'B_evolucao_mensal', row_number() OVER (ORDER BY ano_mes), to_json(t) FROM monthly_revenue t
UNION ALL
SELECT 'C_meios_pagamento', row_number() OVER (ORDER BY valor_total DESC, payment_type), to_json(t)
FROM payment_mix t
UNION ALL
SELECT 'D_credito_vista_parcelado', row_number() OVER (ORDER BY transacoes DESC, tipo), to_json(t)
FROM credit_instalment_split t
UNION ALL
SELECT 'E_recebiveis_longos', 1, to_json(t) FROM long_receivables t
UNION ALL
SELECT 'F_distribuicao_notas', row_number() OVER (ORDER BY nota DESC), to_json(t) FROM review_score_distribution t
UNION ALL
SELECT 'G_atraso_x_nota', row_number() OVER (ORDER BY status DESC), to_json(t) FROM score_by_lateness t
UNION ALL
SELECT 'H_status_entrega', 1, to_json(t) FROM delivery_performance t
UNION ALL
SELECT 'I_frete_alto', row_number() OVER (ORDER BY qtd_itens DESC, frete_alto), to_json(t) FROM high_freight_share t
UNION ALL
SELECT 'J_top10_categorias', row_number() OVER (ORDER BY "receita_R$" DESC, categoria), to_json(t)
FROM top_categories t
UNION ALL
SELECT 'K_recompra', 1, to_json(t) FROM repeat_purchase_rate t
UNION ALL
SELECT 'L_distribuicao_estados', row_number() OVER (ORDER BY pedidos DESC, estado), to_json(t) FROM orders_by_state t
UNION ALL
SELECT 'M_motivos_nota1', row_number() OVER (ORDER BY qtd DESC, motivo), to_json(t) FROM complaint_reasons t
