-- uses: factor_values
SELECT yearmon, factor,
       count(*) AS stock_count,
       count(value) AS value_count,
       avg(value) AS mean_value,
       stddev_samp(value) AS std_value,
       min(value) AS min_value,
       median(value) AS median_value,
       max(value) AS max_value
FROM factor_values
GROUP BY yearmon, factor
