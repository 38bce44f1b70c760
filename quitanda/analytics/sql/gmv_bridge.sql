-- uses: dated_orders, exact_payments
SELECT
    CASE
        WHEN p.order_id IS NULL THEN 'no_order_id'
        WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN ano_mes IS NULL THEN 'no_purchase_time'
        WHEN ano_mes NOT BETWEEN '2017-01' AND '2018-08' THEN 'outside_period'
        WHEN order_status IN ('canceled', 'unavailable') THEN 'reported_but_abandoned'
        ELSE 'reported'
    END AS treatment,
    count(*) AS payment_rows,
    coalesce(sum(amount), 0)::DOUBLE AS payment_value,
    100 * coalesce(sum(amount), 0) / (SELECT nullif(sum(amount), 0) FROM exact_payments) AS gmv_pct
FROM exact_payments p
LEFT JOIN dated_orders o ON o.order_id = p.order_id
GROUP BY treatment
