-- uses: payment_totals, order_value_stats, distinct_counts
SELECT * EXCLUDE (transacoes) FROM payment_totals POSITIONAL JOIN order_value_stats POSITIONAL JOIN distinct_counts
