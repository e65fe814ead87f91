-- uses: factor_table_as_coded
SELECT * EXCLUDE (month_id, flag) FROM factor_table_as_coded WHERE flag <> 0
