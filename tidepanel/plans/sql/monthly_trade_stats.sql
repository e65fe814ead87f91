-- uses: identified_trades
-- Subtracting the month's minimum keeps the small differences between large values, and the
-- fixed order gives equal sets of values the same rounding, so that they tie when ranked.
WITH shifted AS (
    SELECT *, volume - min(volume) OVER cell AS extra_volume,
              amount - min(amount) OVER cell AS extra_amount
    FROM identified_trades
    WINDOW cell AS (PARTITION BY stock_id, yearmon)
)
SELECT stock_id, yearmon,
       count(*) AS trade_count,
       count(*) FILTER (volume = 0) AS zero_count,
       sum(volume)::BIGINT AS volume,
       sum(amount) AS amount,
       stddev_samp(extra_volume ORDER BY extra_volume) AS std_volume,
       stddev_samp(extra_amount ORDER BY extra_amount) AS std_amount
FROM shifted
GROUP BY stock_id, yearmon
