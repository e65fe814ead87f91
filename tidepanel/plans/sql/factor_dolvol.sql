-- uses: monthly_panel
SELECT t.stock_id, t.yearmon,
       CASE WHEN p.volume * p.close_price > 0 THEN ln(p.volume * p.close_price) END AS dolvol
FROM monthly_panel t
LEFT JOIN monthly_panel p ON p.stock_id = t.stock_id AND p.month_id = t.month_id - 2
