-- uses: clean_capital
SELECT stock_id, change_date, shares
FROM clean_capital
WHERE shares IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_id, change_date ORDER BY src_file DESC, src_row DESC) = 1
