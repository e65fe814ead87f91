-- uses: monthly_panel
SELECT t.stock_id, t.yearmon,
       sum(p.volume)::BIGINT AS trailing_volume,
       t.shares,
       trailing_volume / nullif(t.shares, 0) AS turn
FROM monthly_panel t
LEFT JOIN monthly_panel p ON p.stock_id = t.stock_id AND t.month_id - p.month_id BETWEEN 1 AND 3
GROUP BY t.stock_id, t.yearmon, t.shares
