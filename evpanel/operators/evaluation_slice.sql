-- uses: complete_features
SELECT f.*
FROM complete_features f
JOIN (
    SELECT series, ts FROM (
        SELECT series, ts, row_number() OVER (PARTITION BY series ORDER BY ts DESC) AS r
        FROM (SELECT DISTINCT series, ts FROM complete_features)
    ) WHERE r = 2
) d ON f.series = d.series AND f.ts = d.ts
