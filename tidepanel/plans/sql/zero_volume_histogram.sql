-- uses: clean_trades
SELECT (volume = 0)::INT AS is_zero, count(*) AS row_count FROM clean_trades GROUP BY is_zero
