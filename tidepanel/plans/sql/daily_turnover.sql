-- uses: daily_bars, daily_share_counts
SELECT b.stock_id, b.trade_date, b.volume, s.shares,
       CASE WHEN s.shares > 0 THEN b.volume / s.shares END AS turnover,
       CASE WHEN s.shares > 0 THEN b.close_price * s.shares END AS market_value
FROM daily_bars b
ASOF LEFT JOIN daily_share_counts s ON s.stock_id = b.stock_id AND b.trade_date >= s.change_date
