-- uses: monthly_panel, factor_values
WITH outcomes AS (
    SELECT stock_id, t.yearmon, n.month_id - t.month_id AS horizon,
           round(n.close_price / t.close_price - 1, 9) AS outcome
    FROM monthly_panel t
    JOIN monthly_panel n USING (stock_id)
    WHERE horizon IN (1, 3, 6, 12) AND outcome IS NOT NULL
), ranked AS (
    SELECT factor, yearmon, horizon,
           rank() OVER (pairs ORDER BY value) - rank() OVER (pairs ORDER BY value DESC) AS x,
           rank() OVER (pairs ORDER BY outcome) - rank() OVER (pairs ORDER BY outcome DESC) AS y
    FROM factor_values
    JOIN outcomes USING (stock_id, yearmon)
    WHERE value IS NOT NULL
    WINDOW pairs AS (PARTITION BY factor, yearmon, horizon)
)
SELECT factor, yearmon, horizon,
       count(*) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_ic
FROM ranked
GROUP BY factor, yearmon, horizon
HAVING count(*) >= 3
