-- uses: monthly_trade_stats
SELECT yearmon,
       (row_number() OVER (PARTITION BY yearmon ORDER BY amount DESC, stock_id))::INT AS amount_rank,
       stock_id, amount,
       amount / sum(amount) OVER (PARTITION BY yearmon) AS market_share
FROM monthly_trade_stats
WHERE amount > 0
QUALIFY amount_rank <= 10
