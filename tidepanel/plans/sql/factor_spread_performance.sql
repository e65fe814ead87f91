-- uses: factor_decile_portfolios
WITH deciles AS (
    SELECT factor, decile, yearmon // 100 * 12 + yearmon % 100 AS t,
           unnest(['equal', 'value']) AS weighting,
           unnest([equal_return, weighted_return]) AS gain
    FROM factor_decile_portfolios
), spreads AS (
    SELECT factor, weighting, t, arg_max(gain, decile) - arg_min(gain, decile) AS spread,
           spread - avg(spread) OVER (PARTITION BY factor, weighting) AS deviation
    FROM deciles
    WHERE gain IS NOT NULL
    GROUP BY factor, weighting, t
    HAVING count(*) > 1
), long_run AS (
    SELECT factor, weighting, sum(a.deviation * b.deviation * (1 - abs(a.t - b.t) / 4)) AS total
    FROM spreads a
    JOIN spreads b USING (factor, weighting)
    WHERE abs(a.t - b.t) <= 3
    GROUP BY factor, weighting
)
SELECT factor, weighting,
       count(*) AS month_count,
       avg(spread) AS mean_return,
       stddev_samp(spread) AS std_return,
       CASE WHEN std_return > 0 THEN sum(spread) / sqrt(max(total)) END AS t_stat,
       CASE WHEN std_return > 0 THEN sqrt(12) * mean_return / std_return END AS sharpe,
       avg((spread > 0)::INT) AS win_rate
FROM spreads
JOIN long_run USING (factor, weighting)
GROUP BY factor, weighting
