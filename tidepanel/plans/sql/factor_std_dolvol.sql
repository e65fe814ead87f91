-- uses: monthly_panel, monthly_trade_stats
SELECT stock_id, yearmon, std_amount AS std_dolvol
FROM monthly_panel
LEFT JOIN monthly_trade_stats USING (stock_id, yearmon)
