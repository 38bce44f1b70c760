-- uses: order_values
SELECT
    round_even(sum(cents) / count(*), 0) / 100 AS "ticket_medio_R$",
    round_even(median(cents), 0) / 100 AS "ticket_mediana_R$"
FROM (SELECT round(payment_value * 100)::BIGINT AS cents FROM order_values)
