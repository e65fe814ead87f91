-- uses: adjusted_prices
WITH records AS (
    SELECT stkcd AS stock_id, date_trunc('month', listed_on) AS listed,
           if(delisted_on >= listed_on, date_trunc('month', delisted_on), NULL) AS delisted,
           if(isfinite(final_return) AND final_return >= -1, final_return, 0) AS final_return
    FROM listings
    WHERE stkcd IS NOT NULL AND listed_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stkcd ORDER BY record_id DESC) = 1
), prices AS (
    SELECT stock_id, date_trunc('month', trade_date) AS month,
           arg_max(adjusted_price, trade_date) AS price
    FROM adjusted_prices
    GROUP BY ALL
), months AS (
    SELECT *
    FROM records
    JOIN (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM prices)
        ON month BETWEEN listed AND coalesce(delisted, month)
), levels AS (
    SELECT m.*, p.month AS priced, price * if(m.month = delisted, 1 + final_return, 1) AS level
    FROM months m ASOF LEFT JOIN prices p ON p.stock_id = m.stock_id AND p.month <= m.month
)
SELECT stock_id, (year(month) * 100 + month(month))::INT AS yearmon,
       (date_diff('month', listed, month) // 12)::INT AS age, (age = 0)::INT AS ipo,
       CASE month WHEN delisted THEN 'delisted' WHEN priced THEN 'priced' ELSE 'unpriced' END AS status,
       level / lag(level) OVER (PARTITION BY stock_id ORDER BY month) - 1 AS holding_return
FROM levels
