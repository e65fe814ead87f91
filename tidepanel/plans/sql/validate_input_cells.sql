-- uses: cell_values
WITH cells AS (
    SELECT 'trade_rows' AS source_table, src_file, src_row,
           unnest(['stkcd', 'trddt', 'prccls', 'tolstknum', 'tolstknva']) AS column_name,
           unnest([stkcd, trddt, prccls, tolstknum, tolstknva]) AS cell_text
    FROM trade_rows
    WHERE coalesce(stkcd, '') NOT IN ('证券代码', '没有单位')
    UNION ALL
    SELECT 'capital_rows', src_file, src_row,
           unnest(['stkcd', 'shrchgdt', 'nshra']), unnest([stkcd, shrchgdt, nshra])
    FROM capital_rows
    WHERE src_row >= 2
)
SELECT cells.*,
       CASE WHEN coalesce(cell_text, '') = '' THEN 'missing'
            WHEN column_name = 'stkcd'
                THEN if(regexp_full_match(cell_text, '[0-9]{6}'), NULL, 'invalid')
            WHEN column_name IN ('trddt', 'shrchgdt') THEN if(as_date IS NULL, 'invalid', NULL)
            WHEN as_number IS NULL THEN 'invalid'
            WHEN try_cast(cell_text AS DOUBLE) < 0 THEN 'negative'
       END AS problem
FROM cells
LEFT JOIN cell_values ON text = cell_text
WHERE problem IS NOT NULL
