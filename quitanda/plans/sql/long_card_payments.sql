-- uses: card_payments
SELECT * FROM card_payments WHERE payment_installments >= 4
