-- uses: clean_capital, numbered_months, monthly_trade_stats
WITH cells AS (
    SELECT * FROM (SELECT DISTINCT stock_id FROM clean_capital), numbered_months
), last_changes AS (
    SELECT stock_id, yearmon, shares
    FROM clean_capital
    QUALIFY row_number() OVER (PARTITION BY stock_id, yearmon ORDER BY src_file DESC, src_row DESC) = 1
)
SELECT stock_id, yearmon, month_id, shares,
       coalesce(trade_count, 0) AS trade_count,
       coalesce(volume, 0) AS volume
FROM cells
LEFT JOIN last_changes USING (stock_id, yearmon)
LEFT JOIN monthly_trade_stats USING (stock_id, yearmon)
