-- uses: exact_items
SELECT
    product_id,
    item_rows,
    amount::DOUBLE AS revenue,
    row_number() OVER best_first AS place,
    100 * sum(amount) OVER best_first / nullif(sum(amount) OVER (), 0) AS cumulative_pct
FROM (
    SELECT product_id, count(*) AS item_rows, coalesce(sum(price_amount), 0) AS amount
    FROM exact_items
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
WINDOW best_first AS (ORDER BY amount DESC, product_id)
