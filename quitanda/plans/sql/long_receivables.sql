-- uses: exact_payments
SELECT
    coalesce(sum(amount) FILTER (is_long), 0)::DOUBLE AS "valor_R$",
    round_even(10000 * coalesce(sum(amount) FILTER (is_long), 0) / nullif(sum(amount), 0), 0) / 100 AS "pct_do_GMV",
    count(*) FILTER (is_long) AS transacoes,
    round_even(10000 * transacoes / nullif(count(*), 0), 0) / 100 AS pct_transacoes
FROM (SELECT amount, payment_type = 'credit_card' AND payment_installments >= 4 AS is_long FROM exact_payments)
