-- uses: statements_in_force, monthly_returns
WITH filings AS (
    SELECT DISTINCT * FROM financial_statements
)
SELECT stock_id, yearmon,
       n.book_equity / market_value AS bm,
       n.net_income / market_value AS ep,
       n.operating_cash_flow / market_value AS cfp,
       n.revenue / market_value AS sp,
       n.total_liabilities / market_value AS lev,
       (n.revenue - n.cost_of_sales) / if(p.total_assets > 0, p.total_assets, NULL) AS gma,
       (n.operating_income - n.interest_expense) / if(p.book_equity > 0, p.book_equity, NULL)
           AS operprof,
       if(n.total_assets + p.total_assets > 0,
          2 * (n.net_income - n.operating_cash_flow) / (n.total_assets + p.total_assets), NULL) AS acc,
       if(p.total_assets > 0, n.total_assets / p.total_assets - 1, NULL) AS agr,
       if(p.book_equity > 0, n.book_equity / p.book_equity - 1, NULL) AS egr,
       if(p.total_liabilities > 0, n.total_liabilities / p.total_liabilities - 1, NULL) AS lgr,
       if(p.revenue > 0, n.revenue / p.revenue - 1, NULL) AS sgr,
       if(p.employees > 0, n.employees / p.employees - 1, NULL) AS hire,
       (n.fixed_assets - p.fixed_assets + n.inventory - p.inventory)
           / if(p.total_assets > 0, p.total_assets, NULL) AS invest
FROM statements_in_force s
JOIN monthly_returns USING (stock_id, yearmon)
LEFT JOIN filings n ON n.filing_id = s.filing_id
LEFT JOIN filings p ON p.filing_id = s.prior_filing_id
