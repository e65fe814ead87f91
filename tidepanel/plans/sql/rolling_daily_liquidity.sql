-- uses: daily_bars, daily_turnover
SELECT stock_id, trade_date,
       count(*) OVER recent AS bar_count,
       count(*) FILTER (b.volume = 0) OVER recent AS zero_days,
       avg(amount) OVER recent AS mean_amount,
       stddev_samp(amount) OVER recent
           * (min(amount) OVER recent < max(amount) OVER recent)::INT AS std_amount,
       sum(turnover) OVER recent AS sum_turnover,
       stddev_samp(turnover) OVER recent
           * (min(turnover) OVER recent < max(turnover) OVER recent)::INT AS std_turnover
FROM daily_bars b
JOIN daily_turnover USING (stock_id, trade_date)
WINDOW recent AS (PARTITION BY stock_id ORDER BY trade_date RANGE INTERVAL 89 DAY PRECEDING)
