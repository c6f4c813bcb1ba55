-- uses: candle_bars, daily_side_volume
SELECT
    f.series, f.ticker, f.ts, f.bar_end,
    COALESCE(f.open, 0.0) AS open,
    COALESCE(f.high, 0.0) AS high,
    COALESCE(f.low, 0.0) AS low,
    COALESCE(f.close, 0.0) AS close,
    COALESCE(f.mean, 0.0) AS mean,
    COALESCE(f.volume, 0.0) AS volume,
    COALESCE(f.price, 0.0) AS price,
    COALESCE(v.vol_yes, 0.0) AS vol_yes,
    COALESCE(v.vol_no, 0.0) AS vol_no,
    COALESCE(v.vol_yes, 0.0) + COALESCE(v.vol_no, 0.0) AS vol_total
FROM (
    SELECT
        series, ticker, ts, bar_end,
        last_value(open IGNORE NULLS) OVER w AS open,
        last_value(high IGNORE NULLS) OVER w AS high,
        last_value(low IGNORE NULLS) OVER w AS low,
        last_value(close IGNORE NULLS) OVER w AS close,
        last_value(mean IGNORE NULLS) OVER w AS mean,
        last_value(volume IGNORE NULLS) OVER w AS volume,
        last_value(price IGNORE NULLS) OVER w AS price
    FROM candle_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) f
LEFT JOIN daily_side_volume v ON f.ticker = v.ticker AND f.ts = v.ts
