-- uses: daily_bars, market_days
WITH lives AS (
    SELECT stock_id, min(trade_date) AS first_bar, max(trade_date) AS last_bar
    FROM daily_bars
    GROUP BY stock_id
), idle AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY stock_id ORDER BY day_number) AS spell
    FROM lives
    JOIN market_days ON trade_date BETWEEN first_bar AND last_bar
    LEFT JOIN daily_bars USING (stock_id, trade_date)
    WHERE coalesce(volume, 0) = 0
)
SELECT stock_id,
       min(trade_date) AS start_date,
       max(trade_date) AS end_date,
       count(*) AS idle_days,
       count(*) FILTER (volume IS NULL) AS absent_days,
       max(trade_date) < max(last_bar) AS resumed
FROM idle
GROUP BY stock_id, spell
