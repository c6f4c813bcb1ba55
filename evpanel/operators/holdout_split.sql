-- uses: pooled_features
-- The first floor(n * 0.8) rows of a series in (ts, ticker, bar_end) order train.
SELECT series, ticker, bar_end, ts,
    CASE WHEN pos <= floor(n * (1.0 - 0.2)) THEN 'train' ELSE 'validate' END AS role
FROM (
    SELECT series, ticker, bar_end, ts,
        row_number() OVER (PARTITION BY series ORDER BY ts, ticker, bar_end) AS pos,
        count(*) OVER (PARTITION BY series) AS n
    FROM pooled_features
)
