-- uses: monthly_panel
WITH prices AS (
    SELECT stock_id, yearmon,
           lag(close_price, 1) OVER stock AS p1,
           lag(close_price, 2) OVER stock AS p2,
           lag(close_price, 7) OVER stock AS p7,
           lag(close_price, 13) OVER stock AS p13,
           lag(close_price, 37) OVER stock AS p37
    FROM monthly_panel
    WINDOW stock AS (PARTITION BY stock_id ORDER BY month_id)
)
SELECT stock_id, yearmon,
       p1 / p2 - 1 AS mom1m,
       p2 / p7 - 1 AS mom6m,
       p2 / p13 - 1 AS mom12m,
       p13 / p37 - 1 AS mom36m,
       p1 / p7 - p7 / p13 AS chmom
FROM prices
