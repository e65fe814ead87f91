-- uses: daily_bars
SELECT *, (year(trade_date) * 100 + month(trade_date))::INT AS yearmon,
          year(trade_date) * 12 + month(trade_date) - 1 AS month_id
FROM daily_bars
