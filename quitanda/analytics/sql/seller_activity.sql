-- uses: dated_orders
WITH active AS (
    SELECT DISTINCT seller_id, ano_mes, date_trunc('month', order_purchase_timestamp) AS month
    FROM order_items
    JOIN dated_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND ano_mes IS NOT NULL
),
flagged AS (
    SELECT
        ano_mes,
        EXISTS (FROM active e WHERE e.seller_id = a.seller_id AND e.month < a.month) AS sold_before,
        EXISTS (FROM active e WHERE e.seller_id = a.seller_id AND e.month = a.month - INTERVAL 1 MONTH)
            AS sold_last_month
    FROM active a
)
SELECT
    ano_mes,
    count(*) AS active_sellers,
    count(*) FILTER (NOT sold_before) AS new_sellers,
    count(*) FILTER (sold_last_month) AS kept_sellers,
    count(*) FILTER (sold_before AND NOT sold_last_month) AS returned_sellers
FROM flagged
GROUP BY ano_mes
