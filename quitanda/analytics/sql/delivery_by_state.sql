-- uses: delivered_orders
SELECT
    customer_state AS estado,
    count(*) AS delivered_orders,
    count(*) FILTER (entregue_atrasado) AS late_orders,
    100 * late_orders / count(*) AS late_pct,
    avg(lead_time_dias) AS mean_lead_days,
    quantile_cont(lead_time_dias, 0.5) AS median_lead_days,
    quantile_cont(lead_time_dias, 0.9) AS p90_lead_days
FROM delivered_orders
JOIN market_customers USING (customer_id)
WHERE customer_state IS NOT NULL
GROUP BY estado
