-- uses: adjusted_prices
WITH levels AS (
    SELECT stock_id, date_trunc('month', trade_date) AS month,
           arg_max(adjusted_price, trade_date) AS level
    FROM adjusted_prices
    GROUP BY ALL
), returns AS (
    SELECT t.stock_id, t.month, t.level / p.level - 1 AS total_return,
           total_return - if(isfinite(monthly_rate), monthly_rate, NULL) AS excess_return
    FROM levels t
    LEFT JOIN levels p ON p.stock_id = t.stock_id AND p.month = t.month - INTERVAL 1 MONTH
    LEFT JOIN risk_free_rates ON yearmon = year(t.month) * 100 + month(t.month)
)
SELECT t.stock_id, (year(t.month) * 100 + month(t.month))::INT AS yearmon,
       t.total_return, t.excess_return, n.excess_return AS next_excess_return
FROM returns t
LEFT JOIN returns n ON n.stock_id = t.stock_id AND n.month = t.month + INTERVAL 1 MONTH
