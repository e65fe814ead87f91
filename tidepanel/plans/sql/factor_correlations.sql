-- uses: factor_values
WITH factors AS (
    SELECT unnest(['dolvol', 'turn', 'zero', 'std_dolvol', 'std_turn']) AS factor,
           unnest(range(5)) AS place
), pairs AS (
    SELECT a.factor AS factor_a, b.factor AS factor_b FROM factors a JOIN factors b ON a.place < b.place
), monthly AS (
    SELECT a.factor AS factor_a, b.factor AS factor_b, corr(a.value, b.value) AS r
    FROM factor_values a
    JOIN factor_values b USING (stock_id, yearmon)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY factor_a, factor_b, yearmon
    HAVING count(*) >= 3 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT factor_a, factor_b,
       count(r) AS month_count, avg(r) AS mean_corr, min(r) AS min_corr, max(r) AS max_corr
FROM pairs
LEFT JOIN monthly USING (factor_a, factor_b)
GROUP BY factor_a, factor_b
