-- uses: factor_accounting_ratios, monthly_returns, monthly_excess_returns
WITH sorted AS (
    SELECT stock_id, yearmon,
           if(2 * (rank() OVER (month ORDER BY market_value) - 1) < count(*) OVER month, 's', 'b') ||
           CASE WHEN 10 * (rank() OVER (month ORDER BY bm) - 1) < 3 * count(*) OVER month THEN 'l'
                WHEN 10 * (rank() OVER (month ORDER BY bm) - 1) >= 7 * count(*) OVER month THEN 'h'
                ELSE 'm' END AS portfolio
    FROM factor_accounting_ratios JOIN monthly_returns USING (stock_id, yearmon)
    WHERE bm > 0
    WINDOW month AS (PARTITION BY yearmon)
), holdings AS (
    SELECT yearmon + if(yearmon % 100 = 12, 89, 1) AS yearmon, portfolio,
           market_value AS weight, next_excess_return AS outcome
    FROM monthly_returns
    JOIN monthly_excess_returns USING (stock_id, yearmon)
    LEFT JOIN sorted USING (stock_id, yearmon)
    WHERE weight IS NOT NULL AND outcome IS NOT NULL
), portfolios AS (
    SELECT yearmon, map(list(portfolio), list(mean)) AS r
    FROM (
        SELECT yearmon, portfolio, sum(outcome * weight) / sum(weight) AS mean
        FROM holdings WHERE portfolio IS NOT NULL GROUP BY ALL
    )
    GROUP BY yearmon
), market AS (
    SELECT yearmon, count(*) AS stock_count, sum(outcome * weight) / sum(weight) AS market_excess
    FROM holdings GROUP BY yearmon
)
SELECT yearmon, stock_count, market_excess,
       (r['sl'] + r['sm'] + r['sh']) / 3 - (r['bl'] + r['bm'] + r['bh']) / 3 AS smb,
       (r['sh'] + r['bh']) / 2 - (r['sl'] + r['bl']) / 2 AS hml
FROM market LEFT JOIN portfolios USING (yearmon)
