-- uses: listed_universe
SELECT yearmon, count(*) AS listed_stocks, count(*) FILTER (status = 'delisted') AS delistings,
       avg(holding_return) AS universe_return,
       avg(holding_return) FILTER (status = 'priced') AS priced_return,
       avg(holding_return) FILTER (gone IS NULL) AS survivor_return,
       survivor_return - universe_return AS bias
FROM listed_universe
LEFT JOIN (SELECT stock_id AS gone FROM listed_universe WHERE status = 'delisted') ON gone = stock_id
GROUP BY yearmon
