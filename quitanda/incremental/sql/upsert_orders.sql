-- uses: latest_changes
SELECT * FROM market_orders ANTI JOIN latest_changes USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, updated_at) FROM latest_changes
