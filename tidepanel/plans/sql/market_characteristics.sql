-- uses: characteristic_table, factor_industry_adjusted, monthly_panel, month_keyed_bars
WITH history AS (
    SELECT stock_id, yearmon,
           lag(close_price, 11) OVER stock / lag(close_price, 12) OVER stock - 1 AS season,
           close_price / max(close_price) OVER (stock ROWS 11 PRECEDING) AS high12m,
           ln(close_price) AS log_price,
           CASE WHEN shares > 0 AND lag(shares, 12) OVER stock > 0
                THEN shares / lag(shares, 12) OVER stock - 1 END AS chcsho,
           CASE WHEN min(yearmon) OVER stock > (SELECT min(yearmon) FROM monthly_returns)
                THEN (month_id - min(month_id) OVER stock) / 12 END AS age
    FROM monthly_panel
    WINDOW stock AS (PARTITION BY stock_id ORDER BY month_id)
), daily AS (
    SELECT *, lag(daily_return) OVER (PARTITION BY stock_id ORDER BY trade_date) AS previous,
              daily_return - avg(daily_return) OVER (PARTITION BY stock_id, yearmon) AS deviation
    FROM month_keyed_bars
), shapes AS (
    SELECT stock_id, yearmon,
           CASE WHEN count(daily_return) > 2 AND min(daily_return) < max(daily_return)
                THEN avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 END AS skew,
           covar_samp(daily_return, previous) AS serial
    FROM daily
    GROUP BY stock_id, yearmon
)
SELECT stock_id, yearmon, c.industry_code, market_value, next_return,
       c.* EXCLUDE (stock_id, yearmon, industry_code),
       mom6m, mom36m, chmom, season, high12m, log_price, betasq, skew, zerotrade,
       2 * sqrt(if(serial > 0, 0, -serial)) AS baspread,
       chcsho, age, (age < 1)::INT AS ipo, indmom, size_ia, turn_ia,
       CASE WHEN c.industry_code IS NOT NULL
            THEN sum(market_value ** 2) OVER peers / (sum(market_value) OVER peers) ** 2 END AS herf
FROM characteristic_table c
JOIN monthly_returns USING (stock_id, yearmon)
JOIN factor_momentum USING (stock_id, yearmon)
JOIN factor_market_beta USING (stock_id, yearmon)
JOIN factor_illiquidity USING (stock_id, yearmon)
JOIN history USING (stock_id, yearmon)
JOIN shapes USING (stock_id, yearmon)
LEFT JOIN factor_industry_adjusted USING (stock_id, yearmon)
WINDOW peers AS (PARTITION BY yearmon, c.industry_code)
