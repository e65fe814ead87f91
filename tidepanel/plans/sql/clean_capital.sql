-- uses: cell_values
SELECT r.stkcd AS stock_id,
       d.as_date AS change_date,
       (year(d.as_date) * 100 + month(d.as_date))::INT AS yearmon,
       trunc(n.as_number)::BIGINT AS shares,
       r.src_file, r.src_row
FROM capital_rows r
JOIN cell_values d ON d.text = r.shrchgdt
LEFT JOIN cell_values n ON n.text = r.nshra
WHERE r.src_row >= 2 AND r.stkcd <> '' AND d.as_date IS NOT NULL
