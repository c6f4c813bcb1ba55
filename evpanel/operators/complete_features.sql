-- uses: pooled_bars = bar_features(panel=daily_panel)
-- Rows of the pooled panel with all 50 features present.
SELECT * FROM pooled_bars
WHERE COLUMNS('^(RET|VOL|DIST)_.*') IS NOT NULL
