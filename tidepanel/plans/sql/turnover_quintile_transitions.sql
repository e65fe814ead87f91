-- uses: factor_turn, monthly_panel
WITH sorted AS (
    SELECT stock_id, month_id,
           (1 + 5 * (rank() OVER (market ORDER BY turn) - 1) // count(*) OVER market)::INT AS quintile
    FROM factor_turn
    JOIN monthly_panel USING (stock_id, yearmon)
    WHERE turn IS NOT NULL
    WINDOW market AS (PARTITION BY yearmon)
)
SELECT a.quintile AS from_quintile,
       coalesce(b.quintile, 0) AS to_quintile,
       count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.quintile) AS probability
FROM sorted a
LEFT JOIN sorted b ON b.stock_id = a.stock_id AND b.month_id = a.month_id + 3
WHERE a.month_id + 3 <= (SELECT max(month_id) FROM monthly_panel)
GROUP BY a.quintile, to_quintile
