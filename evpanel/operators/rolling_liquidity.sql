-- uses: pooled_bars = bar_features(panel=daily_panel)
SELECT series, ticker, ts, bar_end, VOL_MEAN_5, VOL_MEAN_10
FROM pooled_bars
