-- uses: dated_orders, card_payments
SELECT
    strftime(order_purchase_timestamp + to_months(number::INTEGER), '%Y-%m') AS due_month,
    count(*) AS instalments,
    sum(payment_value / parts) AS amount_due,
    coalesce(sum(payment_value / parts) FILTER (parts >= 4), 0) AS long_amount_due
FROM (
    SELECT *, greatest(payment_installments, 1) AS parts, unnest(generate_series(1, parts)) AS number
    FROM card_payments
    JOIN dated_orders USING (order_id)
    WHERE payment_value IS NOT NULL AND ano_mes IS NOT NULL
)
GROUP BY due_month
