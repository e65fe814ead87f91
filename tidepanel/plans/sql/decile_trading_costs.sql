-- uses: listed_holdings
WITH weights AS (
    SELECT *, 1 / count(*) OVER portfolio AS target,
           (1 + earned) / nullif(sum(1 + earned) OVER portfolio, 0) AS drifted
    FROM listed_holdings
    WINDOW portfolio AS (PARTITION BY factor, yearmon, decile)
)
SELECT w.factor, w.yearmon, w.decile, count(*) AS stock_count,
       count(*) - count(held.stock_id) AS entrant_count,
       1 - sum(least(w.target, coalesce(held.drifted, 0))) AS turnover,
       avg(w.earned) AS gross_return,
       (1 - 0.003 * turnover) * (1 + gross_return) - 1 AS net_return
FROM weights w
LEFT JOIN weights held
    ON held.stock_id = w.stock_id AND held.factor = w.factor AND held.decile = w.decile
    AND held.next_month = w.yearmon
GROUP BY w.factor, w.yearmon, w.decile
