-- uses: pooled_bars = bar_features(panel=daily_panel)
SELECT series, ticker, ts, bar_end, DIST_MIN_20, DIST_MAX_20
FROM pooled_bars
