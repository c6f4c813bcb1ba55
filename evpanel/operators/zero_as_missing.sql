-- uses: daily_panel
SELECT series, ticker, ts, bar_end, open, high, low, close, mean, volume,
    NULLIF(price, 0.0) AS price, vol_yes, vol_no, NULLIF(vol_total, 0.0) AS vol_total
FROM daily_panel
