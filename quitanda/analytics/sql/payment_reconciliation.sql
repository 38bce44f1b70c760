-- uses: exact_payments, exact_items
SELECT
    order_id,
    coalesce(p.amount, 0)::DOUBLE AS paid,
    coalesce(b.amount, 0)::DOUBLE AS billed,
    (coalesce(p.amount, 0) - coalesce(b.amount, 0))::DOUBLE AS difference,
    CASE
        WHEN p.amount IS NULL THEN 'no_payment'
        WHEN b.amount IS NULL THEN 'no_items'
        WHEN p.amount > b.amount THEN 'overpaid'
        ELSE 'underpaid'
    END AS issue
FROM (SELECT order_id, coalesce(sum(amount), 0) AS amount FROM exact_payments GROUP BY order_id) p
FULL JOIN (
    SELECT order_id, coalesce(sum(price_amount), 0) + coalesce(sum(freight_amount), 0) AS amount
    FROM exact_items GROUP BY order_id
) b USING (order_id)
WHERE order_id IS NOT NULL AND p.amount IS DISTINCT FROM b.amount
