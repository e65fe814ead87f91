-- uses: monthly_returns, industry_dummies, factor_momentum, factor_turn
SELECT stock_id, yearmon, industry_code,
       count(*) OVER peers AS peer_count,
       avg(mom12m) OVER peers AS indmom,
       log_size - avg(log_size) OVER peers AS size_ia,
       turn - avg(turn) OVER peers AS turn_ia
FROM monthly_returns
JOIN industry_dummies USING (stock_id, yearmon)
JOIN factor_momentum USING (stock_id, yearmon)
JOIN factor_turn USING (stock_id, yearmon)
WHERE industry_code IS NOT NULL
WINDOW peers AS (PARTITION BY yearmon, industry_code)
