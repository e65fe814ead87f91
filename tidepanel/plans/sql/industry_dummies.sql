-- uses: monthly_panel
WITH usable AS (
    SELECT * FROM industry_rulings JOIN industries USING (industry_code)
), classified AS (
    SELECT stock_id, yearmon, industry_code, sector_code,
           (SELECT coalesce(list(industry_code ORDER BY industry_code), []) FROM industries) AS codes
    FROM monthly_panel
    LEFT JOIN usable
        ON stkcd = stock_id AND year(effective_date) * 100 + month(effective_date) <= yearmon
    QUALIFY row_number() OVER (
        PARTITION BY stock_id, yearmon ORDER BY effective_date DESC, ruling_id DESC) = 1
)
SELECT * EXCLUDE (codes), [(code IS NOT DISTINCT FROM industry_code)::INT FOR code IN codes] AS dummies
FROM classified
