-- uses: month_keyed_trades
SELECT stock_id, month_id, amount,
       CASE WHEN amount > 0 THEN ln(amount)
            WHEN amount = 0 THEN '-inf'::DOUBLE
            ELSE 'nan'::DOUBLE
       END AS dolvol,
       month_id + 2 AS month_id_2,
       src_file, src_row
FROM month_keyed_trades
