-- uses: identified_trades, clean_capital, monthly_trade_stats, daily_share_counts
WITH seen AS (
    SELECT stock_id, yearmon // 100 * 12 + yearmon % 100 - 1 AS month_id
    FROM (SELECT stock_id, yearmon FROM identified_trades UNION SELECT stock_id, yearmon FROM clean_capital)
), spans AS (
    SELECT stock_id,
           unnest(generate_series(min(month_id), (SELECT max(month_id) FROM seen)))::INT AS month_id
    FROM seen
    GROUP BY stock_id
), cells AS (
    SELECT *, month_id // 12 * 100 + month_id % 12 + 1 AS yearmon,
              last_day(make_date(month_id // 12, month_id % 12 + 1, 1)) AS month_end
    FROM spans
), closes AS (
    SELECT stock_id, yearmon, last(price ORDER BY trade_date, src_file, src_row) AS close_price
    FROM identified_trades
    WHERE price > 0
    GROUP BY stock_id, yearmon
)
SELECT c.stock_id, c.yearmon, c.month_id,
       coalesce(trade_count, 0) AS trade_count,
       coalesce(zero_count, 0) AS zero_count,
       volume, amount, close_price, shares
FROM cells c
LEFT JOIN monthly_trade_stats USING (stock_id, yearmon)
LEFT JOIN closes USING (stock_id, yearmon)
ASOF LEFT JOIN daily_share_counts s ON s.stock_id = c.stock_id AND c.month_end >= s.change_date
