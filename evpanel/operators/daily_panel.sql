-- uses: candle_bars, daily_side_volume
SELECT
    b.series, b.ticker, b.ts, b.bar_end,
    COALESCE(b.open, 0.0) AS open,
    COALESCE(b.high, 0.0) AS high,
    COALESCE(b.low, 0.0) AS low,
    COALESCE(b.close, 0.0) AS close,
    COALESCE(b.mean, 0.0) AS mean,
    COALESCE(b.volume, 0.0) AS volume,
    COALESCE(b.price, 0.0) AS price,
    COALESCE(v.vol_yes, 0.0) AS vol_yes,
    COALESCE(v.vol_no, 0.0) AS vol_no,
    COALESCE(v.vol_yes, 0.0) + COALESCE(v.vol_no, 0.0) AS vol_total
FROM candle_bars b
LEFT JOIN daily_side_volume v ON b.ticker = v.ticker AND b.ts = v.ts
