-- uses: pooled_features
-- The last-return rule: y_hat = RET_1, signal = sign, pnl = signal * next return.
SELECT 'momentum' AS model, series, ticker, bar_end, ts AS date, label AS y_true, RET_1 AS y_hat,
    CAST(sign(RET_1) AS DOUBLE) + 0.0 AS signal,
    CAST(sign(RET_1) AS DOUBLE) * label + 0.0 AS pnl
FROM pooled_features
