SELECT *, payment_value::DECIMAL(18, 2) AS amount FROM order_payments
