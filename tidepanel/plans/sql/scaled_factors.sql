-- uses: factor_values, monthly_returns
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY yearmon, factor ORDER BY value) AS place,
              count(*) OVER (PARTITION BY yearmon, factor) AS n
    FROM factor_values
    WHERE value IS NOT NULL
), scaled AS (
    SELECT *, 2 * avg(place) OVER (PARTITION BY yearmon, factor, value) / (n + 1) - 1 AS x
    FROM numbered
)
SELECT stock_id, yearmon,
       sum(if(factor = 'dolvol', x, 0)) AS x_dolvol,
       sum(if(factor = 'turn', x, 0)) AS x_turn,
       sum(if(factor = 'zero', x, 0)) AS x_zero,
       sum(if(factor = 'std_dolvol', x, 0)) AS x_std_dolvol,
       sum(if(factor = 'std_turn', x, 0)) AS x_std_turn,
       next_return
FROM scaled
LEFT JOIN monthly_returns USING (stock_id, yearmon)
GROUP BY stock_id, yearmon, next_return
