-- uses: cell_values
WITH judged AS (
    SELECT *, coalesce(trddt, '') != '' AND as_date IS NULL AS is_invalid
    FROM trade_rows LEFT JOIN cell_values ON text = trddt
    WHERE coalesce(stkcd, '') NOT IN ('证券代码', '没有单位')
)
SELECT src_file,
       count(*) FILTER (NOT is_invalid) AS loaded_rows,
       count(*) FILTER (NOT is_invalid AND (coalesce(stkcd, '') = '' OR as_date IS NULL))
           AS unidentified_rows,
       count(*) FILTER (is_invalid) AS quarantined_rows,
       min(src_row) FILTER (is_invalid) AS first_quarantined_row,
       arg_min(trddt, src_row) FILTER (is_invalid) AS first_invalid_date
FROM judged
GROUP BY src_file
