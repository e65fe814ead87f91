-- uses: identified_trades
SELECT DISTINCT stock_id, trade_date, price, volume, amount FROM identified_trades
