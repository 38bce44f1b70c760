-- uses: exact_payments
SELECT
    count(*) AS card_payments,
    coalesce(sum(amount), 0)::DOUBLE AS card_value,
    avg(payment_installments) AS card_mean_instalments,
    count(*) FILTER (payment_installments >= 4) AS long_payments,
    coalesce(sum(amount) FILTER (payment_installments >= 4), 0)::DOUBLE AS long_value,
    avg(payment_installments) FILTER (payment_installments >= 4) AS long_mean_instalments
FROM exact_payments
WHERE payment_type = 'credit_card'
