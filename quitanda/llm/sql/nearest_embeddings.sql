WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
scored AS (
    SELECT
        asked.vec_id AS query_id,
        found.vec_id,
        list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM quantised AS asked
    JOIN quantised AS found ON found.vec_id <> asked.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
