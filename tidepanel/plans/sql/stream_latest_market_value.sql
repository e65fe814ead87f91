-- uses: identified_trades, clean_capital
WITH prices AS (
    SELECT stock_id,
           last(price ORDER BY trade_date, src_file, src_row) FILTER (price > 0) AS price,
           max(trade_date) FILTER (price > 0) AS price_date
    FROM identified_trades
    GROUP BY stock_id
), counts AS (
    SELECT stock_id,
           last(shares ORDER BY change_date, src_file, src_row) FILTER (shares IS NOT NULL) AS shares,
           max(change_date) FILTER (shares IS NOT NULL) AS shares_date
    FROM clean_capital
    GROUP BY stock_id
)
SELECT *, CASE WHEN shares > 0 THEN price * shares END AS market_value
FROM prices
FULL JOIN counts USING (stock_id)
