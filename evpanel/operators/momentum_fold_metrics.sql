-- uses: momentum_backtest, refit_schedule
-- Fit quality of the rule on rows before each fit date (train) and on that date (test).
SELECT series, fit_date,
    CASE WHEN tr_n < 2 THEN NULL WHEN tr_sst = 0 THEN CASE WHEN tr_sse = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1.0 - tr_sse / tr_sst END AS r2_train,
    CASE WHEN tr_n < 2 THEN NULL ELSE tr_hits / tr_n END AS acc_train,
    CASE WHEN te_n < 2 THEN NULL WHEN te_sst = 0 THEN CASE WHEN te_sse = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1.0 - te_sse / te_sst END AS r2_test,
    CASE WHEN te_n < 2 THEN NULL ELSE te_hits / te_n END AS acc_test
FROM (
    SELECT s.series, s.date AS fit_date,
        count(*) FILTER (WHERE b.date < s.date) AS tr_n,
        sum((b.y_true - b.y_hat) ^ 2) FILTER (WHERE b.date < s.date) AS tr_sse,
        var_pop(b.y_true) FILTER (WHERE b.date < s.date) * count(*) FILTER (WHERE b.date < s.date) AS tr_sst,
        sum(CASE WHEN sign(b.y_hat) = sign(b.y_true) THEN 1.0 ELSE 0.0 END) FILTER (WHERE b.date < s.date) AS tr_hits,
        count(*) FILTER (WHERE b.date = s.date) AS te_n,
        sum((b.y_true - b.y_hat) ^ 2) FILTER (WHERE b.date = s.date) AS te_sse,
        var_pop(b.y_true) FILTER (WHERE b.date = s.date) * count(*) FILTER (WHERE b.date = s.date) AS te_sst,
        sum(CASE WHEN sign(b.y_hat) = sign(b.y_true) THEN 1.0 ELSE 0.0 END) FILTER (WHERE b.date = s.date) AS te_hits
    FROM refit_schedule s
    LEFT JOIN momentum_backtest b ON b.series = s.series AND b.date <= s.date AND b.y_true <> 0
    WHERE s.is_fit
    GROUP BY s.series, s.date
)
