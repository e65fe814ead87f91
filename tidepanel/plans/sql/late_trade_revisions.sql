-- uses: identified_trades
WITH timed AS (
    SELECT t.*, make_timestamp(epoch_us(r.loaded_at)) AS loaded_utc,
           loaded_utc >= date_trunc('month', trade_date) + INTERVAL 1 MONTH + INTERVAL 9 DAY AS late
    FROM identified_trades t
    JOIN trade_rows r USING (src_file, src_row)
)
SELECT stock_id, yearmon,
       count(*) FILTER (NOT late) AS on_time_count,
       count(*) FILTER (late) AS late_count,
       (sum(volume) FILTER (NOT late))::BIGINT AS published_volume,
       sum(volume)::BIGINT AS final_volume,
       (max(loaded_utc::DATE - trade_date) FILTER (late))::INT AS max_delay_days
FROM timed
GROUP BY stock_id, yearmon
HAVING bool_or(late)
