-- uses: exact_payments
SELECT count(*) AS transacoes, coalesce(sum(amount), 0)::DOUBLE AS "GMV_total_R$" FROM exact_payments
