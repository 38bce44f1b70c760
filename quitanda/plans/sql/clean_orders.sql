-- uses: recorded_orders, expected_approvals
SELECT o.* REPLACE (
    coalesce(o.order_approved_at, CASE WHEN order_status = 'delivered' THEN expected_approval_at END)
        AS order_approved_at
)
FROM recorded_orders o
JOIN expected_approvals USING (order_id)
