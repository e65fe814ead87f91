-- uses: daily_bars
SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_number
FROM daily_bars
GROUP BY trade_date
