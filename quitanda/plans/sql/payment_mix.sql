-- uses: exact_payments
SELECT
    payment_type,
    count(amount) AS transacoes,
    coalesce(sum(amount), 0)::DOUBLE AS valor_total,
    round_even(10000 * coalesce(sum(amount), 0) / nullif(sum(sum(amount)) OVER (), 0), 0) / 100 AS pct_valor
FROM exact_payments
WHERE payment_type IS NOT NULL
GROUP BY payment_type
ORDER BY valor_total DESC, payment_type
