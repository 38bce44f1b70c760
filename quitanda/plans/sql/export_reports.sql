-- uses: report_rows
SELECT report, header, count(row_no) AS row_count, true AS has_bom
FROM (
    VALUES
        ('A_gmv', 'GMV_total_R$,ticket_medio_R$,ticket_mediana_R$,total_pedidos,total_clientes,total_vendedores'),
        ('B_evolucao_mensal', 'ano_mes,pedidos,receita,ticket_medio'),
        ('C_meios_pagamento', 'payment_type,transacoes,valor_total,pct_valor'),
        ('D_credito_vista_parcelado', 'tipo,transacoes,pct'),
        ('E_recebiveis_longos', 'valor_R$,pct_do_GMV,transacoes,pct_transacoes'),
        ('F_distribuicao_notas', 'nota,qtd,pct'),
        ('G_atraso_x_nota', 'status,nota_media'),
        ('H_status_entrega',
            'total_pedidos_entregues,entregues_no_prazo,entregues_atrasados,pct_atrasados,atraso_medio_dias'),
        ('I_frete_alto', 'frete_alto,qtd_itens,pct'),
        ('J_top10_categorias', 'categoria,receita_R$,pct'),
        ('K_recompra', 'total_clientes_unicos,clientes_com_recompra,taxa_recompra_pct'),
        ('L_distribuicao_estados', 'estado,pedidos,pct'),
        ('M_motivos_nota1', 'motivo,qtd,pct')
) files (report, header)
LEFT JOIN report_rows USING (report)
GROUP BY report, header
