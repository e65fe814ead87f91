-- uses: factor_values, monthly_returns
WITH sorted AS (
    SELECT *, (1 + 10 * (rank() OVER (section ORDER BY value) - 1) // count(*) OVER section)::INT AS decile
    FROM factor_values
    WHERE value IS NOT NULL
    WINDOW section AS (PARTITION BY yearmon, factor)
)
SELECT factor, yearmon, decile,
       count(*) AS stock_count,
       avg(next_return) AS equal_return,
       sum(next_return * market_value) / sum(market_value) FILTER (next_return IS NOT NULL)
           AS weighted_return
FROM sorted
LEFT JOIN monthly_returns USING (stock_id, yearmon)
GROUP BY factor, yearmon, decile
