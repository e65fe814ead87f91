-- uses: monthly_panel_as_coded
WITH lagged AS (
    SELECT stock_id, yearmon, month_id,
           lag(volume, 1, 0) OVER stock AS volume_lag1,
           lag(volume, 2, 0) OVER stock AS volume_lag2,
           lag(volume, 3, 0) OVER stock AS volume_lag3,
           coalesce(shares, 0) AS shares,
           volume_lag1 + volume_lag2 + volume_lag3 AS total
    FROM monthly_panel_as_coded
    WINDOW stock AS (PARTITION BY stock_id ORDER BY month_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN shares <> 0 THEN total / shares
            WHEN total > 0 THEN 'inf'::DOUBLE
            WHEN total < 0 THEN '-inf'::DOUBLE
            ELSE 0
       END AS turn
FROM lagged
