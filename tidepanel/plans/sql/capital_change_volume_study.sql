-- uses: share_count_history, market_days, daily_turnover
WITH steps AS (
    SELECT stock_id, if(shares > previous_shares, 'up', 'down') AS direction, day_number AS day_zero
    FROM share_count_history
    ASOF JOIN market_days ON valid_from <= trade_date
    WHERE previous_shares IS NOT NULL AND valid_from >= (SELECT min(trade_date) FROM market_days)
)
SELECT direction,
       (day_number - day_zero)::INT AS day_offset,
       count(*) AS event_count,
       avg(turnover) AS mean_turnover
FROM steps
JOIN daily_turnover USING (stock_id)
JOIN market_days USING (trade_date)
WHERE turnover IS NOT NULL AND abs(day_number - day_zero) <= 20
GROUP BY direction, day_offset
