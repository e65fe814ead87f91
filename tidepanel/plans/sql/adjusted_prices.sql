-- uses: daily_bars
WITH actions AS (
    SELECT DISTINCT action_id, stkcd, ex_date,
           coalesce(cash_per_share, 0) AS cash, coalesce(share_factor, 1) AS factor
    FROM corporate_actions
), prices AS (
    SELECT stock_id, trade_date, close_price,
           lag(trade_date) OVER stock AS previous_date, lag(close_price) OVER stock AS previous_price
    FROM daily_bars
    WHERE close_price IS NOT NULL
    WINDOW stock AS (PARTITION BY stock_id ORDER BY trade_date)
), steps AS (
    SELECT stock_id, trade_date, close_price, previous_price, product(factor) AS factor,
           sum(cash) * coalesce(product(product(factor)) OVER (
               PARTITION BY stock_id, trade_date ORDER BY ex_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS earned
    FROM prices
    LEFT JOIN (FROM actions WHERE isfinite(cash) AND isfinite(factor) AND cash >= 0 AND factor > 0)
        ON stkcd = stock_id AND ex_date > previous_date AND ex_date <= trade_date
    GROUP BY stock_id, trade_date, close_price, previous_price, ex_date
), returns AS (
    SELECT stock_id, trade_date, close_price,
           (coalesce(product(factor), 1) * close_price + coalesce(sum(earned), 0)) / previous_price - 1
               AS total_return
    FROM steps
    GROUP BY stock_id, trade_date, close_price, previous_price
)
SELECT *, product(coalesce(1 + total_return, close_price))
              OVER (PARTITION BY stock_id ORDER BY trade_date) AS adjusted_price
FROM returns
