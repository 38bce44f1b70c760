SELECT
    review_id,
    order_id,
    message AS review_comment_message,
    CASE
        WHEN regexp_matches(message, 'não respondeu|vendedor|atendimento|suporte|ignorou', 'i')
        THEN 'Atendimento do Vendedor'
        WHEN regexp_matches(message, 'quebrado|defeito|danificado|parou|não funciona|estragado', 'i')
        THEN 'Produto com Defeito'
        WHEN regexp_matches(message, 'diferente|errado|não era|anúncio|descrição|falso', 'i')
        THEN 'Produto Incorreto / Divergente'
        WHEN regexp_matches(message, 'não recebi|não chegou|entrega|atras|demorou|prazo', 'i')
        THEN 'Problemas Logísticos'
        ELSE 'Outros / Sem detalhe suficiente'
    END AS motivo
FROM (SELECT *, review_comment_message AS message FROM order_reviews)
WHERE review_score = 1 AND message <> 'Sem comentário'
