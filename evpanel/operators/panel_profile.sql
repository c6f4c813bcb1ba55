-- uses: daily_panel
SELECT series, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, count(DISTINCT ts) AS n_dates,
    min(ts) AS first_date, max(ts) AS last_date
FROM daily_panel
GROUP BY series
