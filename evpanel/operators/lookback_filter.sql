-- uses: daily_panel
SELECT * FROM daily_panel
WHERE ts BETWEEN CAST(DATE '2026-06-30' - INTERVAL 365 DAY AS DATE) AND DATE '2026-06-30'
