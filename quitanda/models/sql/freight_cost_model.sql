-- uses: clean_products
-- Cramer's rule on the covariances of weight (w), volume (v), price (p) and freight (f).
WITH priced AS (
    SELECT
        product_weight_g / 1000 AS w,
        product_length_cm * product_height_cm * product_width_cm / 1000 AS v,
        price AS p,
        freight_value AS f
    FROM order_items
    JOIN clean_products USING (product_id)
    WHERE price IS NOT NULL AND freight_value IS NOT NULL
),
moments AS (
    SELECT
        count(*) AS item_rows,
        avg(w) AS mean_w, avg(v) AS mean_v, avg(p) AS mean_p, avg(f) AS mean_f,
        var_pop(w) AS ww, var_pop(v) AS vv, var_pop(p) AS pp,
        covar_pop(w, v) AS wv, covar_pop(w, p) AS wp, covar_pop(v, p) AS vp,
        covar_pop(w, f) AS wf, covar_pop(v, f) AS vf, covar_pop(p, f) AS pf
    FROM priced
),
solved AS (
    SELECT
        *,
        ww * (vv * pp - vp * vp) - wv * (wv * pp - vp * wp) + wp * (wv * vp - vv * wp) AS determinant,
        CASE WHEN determinant > 1e-11 * ww * vv * pp THEN determinant END AS divisor,
        (wf * (vv * pp - vp * vp) - wv * (vf * pp - vp * pf) + wp * (vf * vp - vv * pf)) / divisor AS per_w,
        (ww * (vf * pp - vp * pf) - wf * (wv * pp - vp * wp) + wp * (wv * pf - vf * wp)) / divisor AS per_v,
        (ww * (vv * pf - vf * vp) - wv * (wv * pf - vf * wp) + wf * (wv * vp - vv * wp)) / divisor AS per_p
    FROM moments
)
SELECT
    unnest(['intercept', 'weight_kg', 'volume_litres', 'price']) AS term,
    unnest([mean_f - per_w * mean_w - per_v * mean_v - per_p * mean_p, per_w, per_v, per_p]) AS coefficient,
    item_rows
FROM solved
