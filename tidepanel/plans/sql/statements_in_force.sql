-- uses: monthly_returns
WITH known AS (
    SELECT stock_id, yearmon, fiscal_year, filing_id, published_on,
           count(*) OVER one_year > 1 AS restated,
           fiscal_year = max(fiscal_year) OVER (PARTITION BY stock_id, yearmon) AS is_latest
    FROM monthly_returns
    JOIN (SELECT DISTINCT stkcd, fiscal_year, filing_id, published_on FROM financial_statements)
        ON stkcd = stock_id AND year(published_on) * 100 + month(published_on) <= yearmon
    WHERE year(published_on) > fiscal_year
    WINDOW one_year AS (PARTITION BY stock_id, yearmon, fiscal_year)
    QUALIFY row_number() OVER (one_year ORDER BY published_on DESC, filing_id DESC) = 1
)
SELECT m.stock_id, m.yearmon, k.fiscal_year, k.filing_id, k.published_on, k.restated,
       p.filing_id AS prior_filing_id
FROM monthly_returns m
LEFT JOIN known k ON k.stock_id = m.stock_id AND k.yearmon = m.yearmon AND k.is_latest
LEFT JOIN known p
    ON p.stock_id = m.stock_id AND p.yearmon = m.yearmon AND p.fiscal_year = k.fiscal_year - 1
