-- uses: monthly_panel
SELECT t.stock_id, t.yearmon, t.close_price,
       t.close_price / p.close_price - 1 AS month_return,
       n.close_price / t.close_price - 1 AS next_return,
       CASE WHEN t.shares > 0 THEN t.close_price * t.shares END AS market_value,
       ln(market_value) AS log_size
FROM monthly_panel t
LEFT JOIN monthly_panel p ON p.stock_id = t.stock_id AND p.month_id = t.month_id - 1
LEFT JOIN monthly_panel n ON n.stock_id = t.stock_id AND n.month_id = t.month_id + 1
WHERE t.close_price IS NOT NULL
