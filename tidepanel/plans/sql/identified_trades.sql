-- uses: clean_trades
SELECT *, (year(trade_date) * 100 + month(trade_date))::INT AS yearmon
FROM clean_trades
WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
