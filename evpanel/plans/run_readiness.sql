-- uses: market_listing, run_panel, run_bars = bar_features(panel=run_panel)
-- Per requested run: listed tickers of its series, and distinct dates of the
-- complete feature rows (lags up to the run's n_lags) of tickers with at least
-- min_train such rows inside the run's lookback; ready when both suffice.
SELECT r.run_id, r.series, COALESCE(l.n_tickers, 0) AS n_tickers, COALESCE(d.n_dates, 0) AS n_dates,
    COALESCE(l.n_tickers, 0) > 0 AND COALESCE(d.n_dates, 0) >= r.min_train + 10 AS ready
FROM run_configs r
LEFT JOIN (SELECT series, count(*) AS n_tickers FROM market_listing GROUP BY series) l ON r.series = l.series
LEFT JOIN (
    SELECT run_id, count(DISTINCT ts) AS n_dates
    FROM (
        SELECT c.run_id, f.ticker, f.ts, c.min_train, count(*) OVER (PARTITION BY f.ticker) AS n_complete
        FROM (
            SELECT *, COALESCE(max(CASE WHEN RET_1 IS NULL OR VOL_YES_1 IS NULL OR VOL_NO_1 IS NULL OR VOL_TOTAL_1 IS NULL
                THEN position END) OVER (PARTITION BY ticker ORDER BY position), 0) AS last_gap
            FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_end) AS position FROM run_bars)
        ) f
        JOIN run_configs c ON CAST(split_part(f.ticker, '|', 1) AS BIGINT) = c.run_id
        WHERE TRUE
        AND f.position - f.last_gap >= c.n_lags
        AND RET_MEAN_5 IS NOT NULL
        AND RET_STD_5 IS NOT NULL
        AND VOL_MEAN_5 IS NOT NULL
        AND RET_MEAN_10 IS NOT NULL
        AND RET_STD_10 IS NOT NULL
        AND VOL_MEAN_10 IS NOT NULL
        AND DIST_50 IS NOT NULL
        AND DIST_MIN_20 IS NOT NULL
        AND DIST_MAX_20 IS NOT NULL
        AND VOL_IMBALANCE IS NOT NULL
    )
    WHERE n_complete >= min_train
    GROUP BY run_id
) d ON r.run_id = d.run_id
