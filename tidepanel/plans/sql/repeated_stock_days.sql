-- uses: identified_trades
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stock_id, trade_date, price, volume, amount) AS occurrence
    FROM identified_trades
)
SELECT stock_id, trade_date,
       count(*) AS trade_count,
       count(DISTINCT src_file) AS file_count,
       count(*) FILTER (occurrence = 1) AS version_count,
       sum(if(occurrence > 1, volume, 0))::BIGINT AS surplus_volume
FROM numbered
GROUP BY stock_id, trade_date
HAVING count(*) > 1
