-- uses: translate_categories
SELECT
    seller_id,
    category_en AS categoria,
    sum(coalesce(payment_value, 0) * coalesce(share, 1)) AS paid,
    coalesce(sum(payment_value * coalesce(share, 1)) FILTER (
        payment_type = 'credit_card' AND payment_installments >= 4
    ), 0) AS long_paid
FROM order_payments
LEFT JOIN (
    SELECT
        *,
        CASE
            WHEN sum(weight) OVER whole > 0 THEN weight / sum(weight) OVER whole
            ELSE 1 / count(*) OVER whole
        END AS share
    FROM (
        SELECT *, greatest(coalesce(price, 0) + coalesce(freight_value, 0), 0) AS weight
        FROM order_items
        LEFT JOIN translate_categories USING (product_id)
    )
    WINDOW whole AS (PARTITION BY order_id)
) USING (order_id)
GROUP BY ALL
