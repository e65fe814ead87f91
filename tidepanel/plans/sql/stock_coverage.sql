-- uses: identified_trades, clean_capital, monthly_panel
WITH traded AS (
    SELECT stock_id, count(*) AS trades,
           min(trade_date) AS first_trade, max(trade_date) AS last_trade,
           count(DISTINCT yearmon) AS active,
           count(DISTINCT yearmon) FILTER (coalesce(shares, 0) = 0) AS uncovered
    FROM identified_trades
    JOIN monthly_panel USING (stock_id, yearmon)
    GROUP BY stock_id
), changed AS (
    SELECT stock_id, count(*) AS changes FROM clean_capital GROUP BY stock_id
)
SELECT stock_id,
       CASE WHEN changes IS NULL THEN 'trades_only' WHEN trades IS NULL THEN 'capital_only' ELSE 'both'
       END AS status,
       coalesce(trades, 0) AS trade_count,
       coalesce(changes, 0) AS change_count,
       first_trade, last_trade,
       coalesce(active, 0) AS traded_months,
       coalesce(uncovered, 0) AS months_without_shares
FROM traded
FULL JOIN changed USING (stock_id)
