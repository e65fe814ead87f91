-- uses: factor_turn_as_coded, monthly_trade_stats, identified_trades
SELECT stock_id, yearmon, month_id,
       CASE WHEN t.amount > 0 THEN ln(t.amount) WHEN t.amount = 0 THEN '-inf'::DOUBLE ELSE 0 END AS dolvol,
       turn,
       coalesce(trade_count, 0) AS zero,
       coalesce(std_volume, 0) AS std_dolvol,
       coalesce(std_amount, 0) AS std_turn,
       dolvol + turn + zero + std_dolvol + std_turn AS flag
FROM factor_turn_as_coded
LEFT JOIN monthly_trade_stats USING (stock_id, yearmon)
LEFT JOIN identified_trades t USING (stock_id, yearmon)
