-- uses: clean_dataset
SELECT
    table_name,
    sum(nulls_before)::BIGINT AS nulls_before,
    sum(nulls_after)::BIGINT AS nulls_after,
    sum(nulls_before - nulls_after)::BIGINT AS nulls_filled
FROM clean_dataset
WHERE table_name <> 'market_orders'
GROUP BY table_name
