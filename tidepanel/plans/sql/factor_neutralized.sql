-- uses: factor_values, monthly_returns, industry_dummies
WITH centred AS (
    SELECT stock_id, yearmon, factor,
           value - avg(value) OVER industry AS y,
           log_size - avg(log_size) OVER industry AS x
    FROM factor_values
    JOIN monthly_returns USING (stock_id, yearmon)
    JOIN industry_dummies USING (stock_id, yearmon)
    WHERE value IS NOT NULL AND log_size IS NOT NULL AND industry_code IS NOT NULL
    WINDOW industry AS (PARTITION BY yearmon, factor, industry_code)
)
SELECT stock_id, yearmon, factor,
       y - x * if(sum(x * x) OVER section > 1e-20, sum(x * y) OVER section / sum(x * x) OVER section, 0)
           AS residual
FROM centred
WINDOW section AS (PARTITION BY yearmon, factor)
