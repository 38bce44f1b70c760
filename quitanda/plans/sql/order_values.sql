-- uses: exact_payments
SELECT order_id, coalesce(sum(amount), 0)::DOUBLE AS payment_value
FROM exact_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
