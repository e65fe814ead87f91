-- uses: monthly_trade_stats, numbered_months
SELECT stock_id, month_id, std_volume AS std_dolvol
FROM monthly_trade_stats
JOIN numbered_months USING (yearmon)
