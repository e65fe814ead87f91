-- uses: monthly_panel
SELECT t.stock_id, t.yearmon, CASE WHEN p.trade_count > 0 THEN p.zero_count END AS zero
FROM monthly_panel t
LEFT JOIN monthly_panel p ON p.stock_id = t.stock_id AND p.month_id = t.month_id - 1
