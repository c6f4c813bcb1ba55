-- uses: daily_panel
SELECT series, ticker, ts, bar_end,
    pf / lag(pf) OVER w - 1 AS ret,
    p / lag(p) OVER w - 1 AS ret_unpadded
FROM (
    SELECT *, NULLIF(price, 0.0) AS p,
        last_value(NULLIF(price, 0.0) IGNORE NULLS) OVER (
            PARTITION BY ticker ORDER BY bar_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pf
    FROM daily_panel
)
WINDOW w AS (PARTITION BY ticker ORDER BY bar_end)
