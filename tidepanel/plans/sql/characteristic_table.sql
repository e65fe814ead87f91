-- uses: monthly_returns, panel_factors, factor_momentum, factor_illiquidity
-- uses: factor_return_volatility, factor_market_beta, industry_dummies
SELECT stock_id, yearmon, dolvol, turn, zero, std_dolvol, std_turn, log_size,
       mom1m, mom12m, ill, retvol, maxret, beta, idiovol, industry_code
FROM monthly_returns
LEFT JOIN panel_factors USING (stock_id, yearmon)
LEFT JOIN factor_momentum USING (stock_id, yearmon)
LEFT JOIN factor_illiquidity USING (stock_id, yearmon)
LEFT JOIN factor_return_volatility USING (stock_id, yearmon)
LEFT JOIN factor_market_beta USING (stock_id, yearmon)
LEFT JOIN industry_dummies USING (stock_id, yearmon)
