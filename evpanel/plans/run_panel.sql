-- uses: daily_panel
-- Panel rows of each requested run's series inside its lookback, keyed by run
-- and ticker ('<run_id>|<ticker>') so that feature windows never mix runs.
SELECT p.series, CAST(r.run_id AS VARCHAR) || '|' || p.ticker AS ticker, p.ts, p.bar_end,
    p.open, p.high, p.low, p.close, p.mean, p.volume, p.price, p.vol_yes, p.vol_no, p.vol_total
FROM daily_panel p
JOIN run_configs r ON p.series = r.series
WHERE p.ts BETWEEN r.as_of - r.window_days AND r.as_of
