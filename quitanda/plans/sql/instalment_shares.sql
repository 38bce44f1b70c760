-- uses: exact_payments
SELECT
    payment_installments AS parcelas,
    count(*) AS transacoes,
    round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS pct,
    round_even(10000 * coalesce(sum(amount), 0) / nullif(sum(sum(amount)) OVER (), 0), 0) / 100 AS pct_valor
FROM exact_payments
WHERE payment_type = 'credit_card' AND payment_installments IS NOT NULL
GROUP BY parcelas
