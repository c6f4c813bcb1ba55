-- uses: trading_calendar
SELECT c.series, n.n_dates, c.date AS val_date
FROM trading_calendar c
JOIN (SELECT series, count(*) AS n_dates FROM trading_calendar GROUP BY series) n ON c.series = n.series
WHERE c.i = CAST(floor(n.n_dates * (1.0 - 0.2)) AS INTEGER)
