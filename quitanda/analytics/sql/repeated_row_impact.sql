-- uses: exact_payments, exact_items
WITH totals AS (
    SELECT
        'order_payments' AS table_name,
        count(*) AS repeated_rows,
        (SELECT coalesce(sum(amount), 0) FROM exact_payments) AS everything,
        coalesce(sum(amount), 0) AS repeated
    FROM (FROM exact_payments EXCEPT ALL SELECT DISTINCT * FROM exact_payments)
    UNION ALL
    SELECT
        'order_items',
        count(*),
        (SELECT coalesce(sum(price_amount), 0) FROM exact_items),
        coalesce(sum(price_amount), 0)
    FROM (FROM exact_items EXCEPT ALL SELECT DISTINCT * FROM exact_items)
)
SELECT
    table_name,
    repeated_rows,
    everything::DOUBLE AS revenue,
    repeated::DOUBLE AS repeated_revenue,
    100 * repeated / nullif(everything, 0) AS repeated_pct
FROM totals
