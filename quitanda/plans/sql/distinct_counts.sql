SELECT
    (SELECT count(DISTINCT order_id) FROM market_orders) AS total_pedidos,
    (SELECT count(DISTINCT customer_unique_id) FROM market_customers) AS total_clientes,
    (SELECT count(DISTINCT seller_id) FROM market_sellers) AS total_vendedores
