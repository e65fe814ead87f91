-- uses: cell_values
SELECT nullif(r.stkcd, '') AS stock_id,
       d.as_date AS trade_date,
       CASE WHEN p.as_number IS NULL THEN 0 ELSE try_cast(r.prccls AS DOUBLE) END AS price,
       coalesce(trunc(v.as_number), 0)::BIGINT AS volume,
       coalesce(round(a.as_number, 4), 0)::DECIMAL(24, 4) AS amount,
       r.src_file, r.src_row
FROM trade_rows r
LEFT JOIN cell_values d ON d.text = r.trddt
LEFT JOIN cell_values p ON p.text = r.prccls
LEFT JOIN cell_values v ON v.text = r.tolstknum
LEFT JOIN cell_values a ON a.text = r.tolstknva
WHERE coalesce(r.stkcd, '') NOT IN ('证券代码', '没有单位')
  AND (d.as_date IS NOT NULL OR coalesce(r.trddt, '') = '')
