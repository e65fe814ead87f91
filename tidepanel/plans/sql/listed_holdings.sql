-- uses: factor_values, monthly_returns, listed_universe
SELECT factor, f.yearmon, f.stock_id, market_value,
       f.yearmon + if(f.yearmon % 100 = 12, 89, 1) AS next_month,
       later.holding_return AS earned, later.status AS fate,
       (1 + 10 * (rank() OVER (section ORDER BY value) - 1) // count(*) OVER section)::INT AS decile
FROM factor_values f
JOIN listed_universe u ON u.stock_id = f.stock_id AND u.yearmon = f.yearmon AND u.status = 'priced'
LEFT JOIN monthly_returns r ON r.stock_id = f.stock_id AND r.yearmon = f.yearmon
LEFT JOIN listed_universe later
    ON later.stock_id = f.stock_id AND later.yearmon = f.yearmon + if(f.yearmon % 100 = 12, 89, 1)
WHERE value IS NOT NULL
WINDOW section AS (PARTITION BY f.yearmon, factor)
