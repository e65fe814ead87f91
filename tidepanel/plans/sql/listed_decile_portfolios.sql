-- uses: listed_holdings
SELECT factor, yearmon, decile, count(*) AS stock_count,
       count(*) FILTER (fate = 'unpriced') AS suspended_count,
       count(*) FILTER (fate = 'delisted') AS delisted_count,
       avg(earned) AS equal_return,
       sum(earned * market_value) / sum(market_value) FILTER (earned IS NOT NULL) AS weighted_return,
       avg(earned) FILTER (fate = 'priced') AS priced_return,
       priced_return - equal_return AS bias
FROM listed_holdings
GROUP BY factor, yearmon, decile
