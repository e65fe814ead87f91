-- uses: monthly_panel, monthly_trade_stats
SELECT stock_id, yearmon, std_volume / nullif(shares, 0) AS std_turn
FROM monthly_panel
LEFT JOIN monthly_trade_stats USING (stock_id, yearmon)
