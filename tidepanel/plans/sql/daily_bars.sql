-- uses: identified_trades
WITH bars AS (
    SELECT stock_id, trade_date,
           count(*) AS trade_count,
           sum(volume)::BIGINT AS volume,
           sum(amount) AS amount,
           last(price ORDER BY src_file, src_row) FILTER (price > 0) AS close_price
    FROM identified_trades
    GROUP BY stock_id, trade_date
)
SELECT b.*, b.close_price / p.close_price - 1 AS daily_return
FROM bars b
ASOF LEFT JOIN (SELECT * FROM bars WHERE close_price IS NOT NULL) p
    ON p.stock_id = b.stock_id AND b.trade_date > p.trade_date
