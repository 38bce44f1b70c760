-- uses: card_payments
SELECT *, if(payment_installments > 1, 'Parcelado (>1x)', 'À Vista (1x)') AS tipo FROM card_payments
