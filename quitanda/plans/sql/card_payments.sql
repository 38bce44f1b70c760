SELECT * FROM order_payments WHERE payment_type = 'credit_card'
