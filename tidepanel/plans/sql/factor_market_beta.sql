-- uses: month_keyed_bars
WITH paired AS (
    SELECT stock_id, month_id, daily_return AS y, avg(daily_return) OVER (PARTITION BY trade_date) AS x
    FROM month_keyed_bars
    WHERE daily_return IS NOT NULL
), observations AS (
    SELECT stock_id, month_id + unnest(generate_series(1, 12)) AS month_id, x, y FROM paired
), slopes AS (
    SELECT stock_id, yearmon, month_id,
           count(y) AS return_count,
           CASE WHEN count(y) >= 60 AND min(x) < max(x) THEN regr_slope(y, x) END AS beta
    FROM (SELECT DISTINCT stock_id, yearmon, month_id FROM month_keyed_bars)
    LEFT JOIN observations USING (stock_id, month_id)
    GROUP BY stock_id, yearmon, month_id
)
SELECT stock_id, yearmon, return_count, beta, beta * beta AS betasq, stddev_samp(y - beta * x) AS idiovol
FROM slopes
LEFT JOIN observations USING (stock_id, month_id)
GROUP BY stock_id, yearmon, return_count, beta
