SELECT order_id AS pedido, payment_type AS tipo, payment_installments AS parcelas, payment_value AS "valor_R$"
FROM order_payments
