-- uses: delivered_orders
SELECT estado, delivered_orders, min(atraso_dias) AS extra_days
FROM (
    SELECT
        customer_state AS estado,
        atraso_dias,
        count(*) OVER (PARTITION BY customer_state) AS delivered_orders,
        count(*) OVER (PARTITION BY customer_state ORDER BY atraso_dias) AS on_time
    FROM delivered_orders
    JOIN market_customers USING (customer_id)
    WHERE customer_state IS NOT NULL AND atraso_dias IS NOT NULL
)
WHERE 100 * on_time >= 95 * delivered_orders
GROUP BY estado, delivered_orders
