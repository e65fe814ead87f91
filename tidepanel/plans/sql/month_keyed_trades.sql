-- uses: identified_trades, numbered_months
SELECT stock_id, trade_date, price, volume, amount, src_file, src_row,
       year(trade_date)::INT AS trade_year,
       month(trade_date)::INT AS trade_month,
       strftime(trade_date, '%Y%m%d') AS date_key,
       yearmon, month_id
FROM identified_trades
LEFT JOIN numbered_months USING (yearmon)
