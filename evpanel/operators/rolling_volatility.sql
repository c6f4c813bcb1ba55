-- uses: pooled_bars = bar_features(panel=daily_panel)
SELECT series, ticker, ts, bar_end, RET_STD_5, RET_STD_10
FROM pooled_bars
