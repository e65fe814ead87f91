-- uses: clean_capital
SELECT yearmon, (row_number() OVER (ORDER BY yearmon) - 1)::INT AS month_id
FROM clean_capital
GROUP BY yearmon
