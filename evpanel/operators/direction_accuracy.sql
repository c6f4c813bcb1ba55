-- uses: momentum_backtest
SELECT series,
    CASE WHEN count(*) FILTER (WHERE y_true <> 0) < 2 THEN NULL
         ELSE avg(CASE WHEN sign(y_hat) = sign(y_true) THEN 1.0 ELSE 0.0 END) FILTER (WHERE y_true <> 0) END AS accuracy
FROM momentum_backtest
GROUP BY series
