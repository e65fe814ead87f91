-- uses: monthly_panel_as_coded, factor_dolvol_as_coded, identified_trades
SELECT c.stock_id, c.yearmon, c.month_id, t.trade_date, d.dolvol
FROM monthly_panel_as_coded c
LEFT JOIN factor_dolvol_as_coded d ON d.stock_id = c.stock_id AND d.month_id_2 = c.month_id
LEFT JOIN identified_trades t ON t.src_file = d.src_file AND t.src_row = d.src_row
