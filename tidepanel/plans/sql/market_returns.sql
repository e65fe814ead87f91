-- uses: monthly_returns
WITH weighted AS (
    SELECT *, lag(market_value) OVER (PARTITION BY stock_id ORDER BY yearmon) AS weight
    FROM monthly_returns
), monthly AS (
    SELECT yearmon,
           count(*) AS stock_count,
           avg(month_return) AS equal_return,
           sum(month_return * weight) / sum(weight) AS weighted_return
    FROM weighted
    WHERE month_return IS NOT NULL
    GROUP BY yearmon
)
SELECT *, 100 * product(1 + coalesce(weighted_return, 0)) OVER (ORDER BY yearmon) AS index_level
FROM monthly
