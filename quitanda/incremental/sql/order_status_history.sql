WITH changes AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS place,
        row_number() OVER (PARTITION BY order_id, order_status ORDER BY updated_at, update_id) AS place_in_status
    FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL)
),
runs AS (
    SELECT order_id, order_status, min(place) AS first_place, min(updated_at) AS valid_from, count(*) AS update_count
    FROM changes
    GROUP BY order_id, order_status, place - place_in_status
)
SELECT
    order_id,
    (row_number() OVER history)::INTEGER AS period_no,
    order_status,
    valid_from,
    lead(valid_from) OVER history AS valid_to,
    update_count
FROM runs
WINDOW history AS (PARTITION BY order_id ORDER BY first_place)
