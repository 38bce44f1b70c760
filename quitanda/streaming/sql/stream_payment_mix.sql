-- uses: payment_mix
SELECT * FROM payment_mix
