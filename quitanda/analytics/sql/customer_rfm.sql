-- uses: purchases, exact_payments
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        customer_unique_id,
        (max(max(order_purchase_timestamp)::DATE) OVER () - max(order_purchase_timestamp)::DATE)::INTEGER
            AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(amount), 0)::DOUBLE AS monetary
    FROM purchases
    LEFT JOIN exact_payments USING (order_id)
    GROUP BY customer_unique_id
)
