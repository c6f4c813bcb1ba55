-- uses: pooled_features, refit_schedule
SELECT r.series, s.date AS fit_date, r.ticker, r.bar_end, r.ts, 'train' AS role
FROM pooled_features r
JOIN refit_schedule s ON r.series = s.series AND s.is_fit AND r.ts < s.date
UNION ALL
SELECT r.series, s.fit_date, r.ticker, r.bar_end, r.ts, 'test' AS role
FROM pooled_features r
JOIN refit_schedule s ON r.series = s.series AND r.ts = s.date
