-- uses: purchases
SELECT
    if(is_late, 'Atrasado', 'No Prazo') AS status,
    count(*) AS people,
    count(*) FILTER (last_purchase > order_purchase_timestamp) AS returning_people,
    100 * returning_people / people AS repeat_pct
FROM (
    SELECT *, max(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS last_purchase
    FROM purchases
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) = 1
)
WHERE is_delivered
GROUP BY status
