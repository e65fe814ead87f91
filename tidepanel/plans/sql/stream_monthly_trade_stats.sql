-- uses: monthly_trade_stats
SELECT * FROM monthly_trade_stats
