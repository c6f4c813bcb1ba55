-- uses: pooled_bars = bar_features(panel=daily_panel)
SELECT series, ticker, ts, bar_end, RET_1, VOL_YES_1, VOL_NO_1, VOL_TOTAL_1, RET_2, VOL_YES_2, VOL_NO_2, VOL_TOTAL_2, RET_3, VOL_YES_3, VOL_NO_3, VOL_TOTAL_3, RET_4, VOL_YES_4, VOL_NO_4, VOL_TOTAL_4, RET_5, VOL_YES_5, VOL_NO_5, VOL_TOTAL_5, RET_6, VOL_YES_6, VOL_NO_6, VOL_TOTAL_6, RET_7, VOL_YES_7, VOL_NO_7, VOL_TOTAL_7, RET_8, VOL_YES_8, VOL_NO_8, VOL_TOTAL_8, RET_9, VOL_YES_9, VOL_NO_9, VOL_TOTAL_9, RET_10, VOL_YES_10, VOL_NO_10, VOL_TOTAL_10
FROM pooled_bars
