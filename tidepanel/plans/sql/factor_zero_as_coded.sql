-- uses: month_keyed_trades
SELECT stock_id, month_id, count(*) AS zero, month_id + 1 AS month_id_1
FROM month_keyed_trades
WHERE month_id IS NOT NULL
GROUP BY stock_id, month_id
