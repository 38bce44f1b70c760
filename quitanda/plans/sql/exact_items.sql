SELECT
    *,
    price::DECIMAL(18, 2) AS price_amount,
    freight_value::DECIMAL(18, 2) AS freight_amount,
    freight_value / nullif(price, 0) AS freight_ratio,
    coalesce(freight_ratio >= 0.75, false) AS frete_alto
FROM order_items
