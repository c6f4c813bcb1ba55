-- uses: pooled_bars = bar_features(panel=daily_panel)
SELECT series, ticker, ts, bar_end, RET_MEAN_5, RET_MEAN_10
FROM pooled_bars
