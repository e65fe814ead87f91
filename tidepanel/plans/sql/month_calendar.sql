-- uses: identified_trades, clean_capital, numbered_months, monthly_panel_as_coded
WITH traded AS (
    SELECT yearmon, count(*) AS trades, count(*) FILTER (month_id IS NULL) AS lost
    FROM identified_trades
    LEFT JOIN monthly_panel_as_coded USING (stock_id, yearmon)
    GROUP BY yearmon
), changed AS (
    SELECT yearmon, count(*) AS changes FROM clean_capital GROUP BY yearmon
)
SELECT yearmon, month_id,
       coalesce(changes, 0) AS change_count,
       coalesce(trades, 0) AS trade_count,
       coalesce(lost, 0) AS off_grid_trades
FROM traded
FULL JOIN changed USING (yearmon)
LEFT JOIN numbered_months USING (yearmon)
