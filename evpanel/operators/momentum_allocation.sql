-- uses: evaluation_slice
SELECT series, ticker, bar_end, date, y_true, y_hat, weight, pnl,
    avg(CASE WHEN pnl > 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY series) AS win_rate
FROM (
    SELECT *, weight * y_true + 0.0 AS pnl
    FROM (
        SELECT series, ticker, bar_end, ts AS date, label AS y_true, RET_1 AS y_hat,
            RET_1 / (sum(abs(RET_1)) OVER (PARTITION BY series) + 1e-9) + 0.0 AS weight
        FROM evaluation_slice
    )
)
