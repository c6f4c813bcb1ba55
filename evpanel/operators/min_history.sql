-- uses: daily_panel, complete_features
SELECT t.series, t.ticker, COALESCE(c.n, 0) AS n_complete, COALESCE(c.n, 0) >= 30 AS kept
FROM (SELECT DISTINCT series, ticker FROM daily_panel) t
LEFT JOIN (SELECT ticker, count(*) AS n FROM complete_features GROUP BY ticker) c ON t.ticker = c.ticker
