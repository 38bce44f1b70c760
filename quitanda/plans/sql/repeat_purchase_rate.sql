-- uses: orders_per_customer
SELECT
    count(*) AS total_clientes_unicos,
    count(*) FILTER (is_repeat) AS clientes_com_recompra,
    round_even(10000 * clientes_com_recompra / nullif(count(*), 0), 0) / 100 AS taxa_recompra_pct
FROM orders_per_customer
