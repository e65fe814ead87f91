-- uses: daily_share_counts
WITH steps AS (
    SELECT *
    FROM daily_share_counts
    QUALIFY shares IS DISTINCT FROM lag(shares) OVER (PARTITION BY stock_id ORDER BY change_date)
)
SELECT stock_id,
       change_date AS valid_from,
       lead(change_date) OVER stock AS valid_to,
       shares,
       lag(shares) OVER stock AS previous_shares
FROM steps
WINDOW stock AS (PARTITION BY stock_id ORDER BY change_date)
