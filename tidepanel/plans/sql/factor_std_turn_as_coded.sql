-- uses: factor_turn_as_coded, factor_zero_as_coded, monthly_trade_stats
SELECT t.* REPLACE (if(isinf(t.turn), 0, t.turn) AS turn),
       coalesce(z.zero, 0) AS zero,
       coalesce(s.std_amount, 0) AS std_turn
FROM factor_turn_as_coded t
LEFT JOIN factor_zero_as_coded z ON z.stock_id = t.stock_id AND z.month_id_1 = t.month_id
LEFT JOIN monthly_trade_stats s ON s.stock_id = t.stock_id AND s.yearmon = t.yearmon
