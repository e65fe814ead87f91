-- uses: month_keyed_bars
SELECT stock_id, yearmon,
       count(*) AS return_count,
       stddev_samp(daily_return) AS retvol,
       max(daily_return) AS maxret
FROM month_keyed_bars
WHERE daily_return IS NOT NULL
GROUP BY stock_id, yearmon
