-- uses: trading_calendar
-- First fit: smallest i >= 60 with n_train >= 20; later fits every refit_freq (1) dates.
SELECT series, date, i,
    last_value(CASE WHEN is_fit THEN date END IGNORE NULLS) OVER (
        PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fit_date,
    is_fit
FROM (
    SELECT c.*, (c.i = f.first_i OR (c.i - 60) % 1 = 0) AS is_fit
    FROM trading_calendar c
    JOIN (SELECT series, min(i) AS first_i FROM trading_calendar WHERE i >= 60 AND n_train >= 20 GROUP BY series) f
        ON c.series = f.series
    WHERE c.i >= f.first_i
)
