-- uses: factor_dolvol, factor_turn, factor_zero, factor_std_dolvol, factor_std_turn
SELECT stock_id, yearmon, dolvol, turn, zero, std_dolvol, std_turn
FROM factor_dolvol
JOIN factor_turn USING (stock_id, yearmon)
JOIN factor_zero USING (stock_id, yearmon)
JOIN factor_std_dolvol USING (stock_id, yearmon)
JOIN factor_std_turn USING (stock_id, yearmon)
