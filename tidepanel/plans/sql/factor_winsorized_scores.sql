-- uses: factor_values
WITH limited AS (
    SELECT stock_id, yearmon, factor,
           least(greatest(value, quantile_cont(value, 0.01) OVER section),
                 quantile_cont(value, 0.99) OVER section) AS clipped
    FROM factor_values
    WHERE value IS NOT NULL
    WINDOW section AS (PARTITION BY yearmon, factor)
)
SELECT *, CASE WHEN min(clipped) OVER peers < max(clipped) OVER peers
               THEN (clipped - avg(clipped) OVER peers) / stddev_samp(clipped) OVER peers END AS z_score
FROM limited
WINDOW peers AS (PARTITION BY yearmon, factor)
