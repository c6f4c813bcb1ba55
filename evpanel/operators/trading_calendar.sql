-- uses: pooled_features
SELECT series, date, CAST(row_number() OVER (PARTITION BY series ORDER BY date) - 1 AS INTEGER) AS i, n_rows,
    CAST(COALESCE(sum(n_rows) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n_train,
    count(*) OVER (PARTITION BY series) < 61 AS short
FROM (SELECT series, ts AS date, count(*) AS n_rows FROM pooled_features GROUP BY series, ts)
