-- uses: payment_totals, exact_items
SELECT *
FROM payment_totals
POSITIONAL JOIN (
    SELECT
        count(*) AS qtd_itens,
        coalesce(sum(price_amount), 0)::DOUBLE AS "itens_R$",
        coalesce(sum(freight_amount), 0)::DOUBLE AS "frete_R$"
    FROM exact_items
)
