-- uses: monthly_returns, factor_turn
WITH by_size AS (
    SELECT *, (1 + 5 * (rank() OVER (market ORDER BY log_size) - 1) // count(*) OVER market)::INT
                  AS size_quintile
    FROM monthly_returns
    JOIN factor_turn USING (stock_id, yearmon)
    WHERE log_size IS NOT NULL AND turn IS NOT NULL
    WINDOW market AS (PARTITION BY yearmon)
), by_both AS (
    SELECT *, (1 + 5 * (rank() OVER (peers ORDER BY turn) - 1) // count(*) OVER peers)::INT
                  AS turn_quintile
    FROM by_size
    WINDOW peers AS (PARTITION BY yearmon, size_quintile)
), monthly AS (
    SELECT size_quintile, turn_quintile, avg(next_return) AS gain
    FROM by_both
    GROUP BY size_quintile, turn_quintile, yearmon
)
SELECT size_quintile, turn_quintile,
       count(*) AS month_count, avg(gain) AS mean_return, stddev_samp(gain) AS std_return
FROM monthly
WHERE gain IS NOT NULL
GROUP BY size_quintile, turn_quintile
