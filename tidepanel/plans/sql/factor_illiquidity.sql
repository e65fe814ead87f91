-- uses: month_keyed_bars, monthly_panel
WITH monthly AS (
    SELECT stock_id, yearmon,
           count(*) AS bar_count,
           count(*) FILTER (volume = 0) AS idle,
           avg(abs(daily_return) / amount) FILTER (amount > 0) AS ill
    FROM month_keyed_bars
    GROUP BY stock_id, yearmon
)
SELECT stock_id, yearmon, bar_count, ill,
       CASE WHEN volume > 0 AND shares > 0
            THEN (idle + 1 / (480000 * (volume / shares))) * 21 / bar_count END AS zerotrade
FROM monthly
JOIN monthly_panel USING (stock_id, yearmon)
