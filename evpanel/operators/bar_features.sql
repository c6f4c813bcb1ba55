-- Every feature and the label over the rows of {panel}, warm-up rows included.
SELECT
    series, ticker, ts, bar_end,
    lag(ret, 1) OVER w AS RET_1,
    lag(vol_yes, 1) OVER w AS VOL_YES_1,
    lag(vol_no, 1) OVER w AS VOL_NO_1,
    lag(v, 1) OVER w AS VOL_TOTAL_1,
    lag(ret, 2) OVER w AS RET_2,
    lag(vol_yes, 2) OVER w AS VOL_YES_2,
    lag(vol_no, 2) OVER w AS VOL_NO_2,
    lag(v, 2) OVER w AS VOL_TOTAL_2,
    lag(ret, 3) OVER w AS RET_3,
    lag(vol_yes, 3) OVER w AS VOL_YES_3,
    lag(vol_no, 3) OVER w AS VOL_NO_3,
    lag(v, 3) OVER w AS VOL_TOTAL_3,
    lag(ret, 4) OVER w AS RET_4,
    lag(vol_yes, 4) OVER w AS VOL_YES_4,
    lag(vol_no, 4) OVER w AS VOL_NO_4,
    lag(v, 4) OVER w AS VOL_TOTAL_4,
    lag(ret, 5) OVER w AS RET_5,
    lag(vol_yes, 5) OVER w AS VOL_YES_5,
    lag(vol_no, 5) OVER w AS VOL_NO_5,
    lag(v, 5) OVER w AS VOL_TOTAL_5,
    lag(ret, 6) OVER w AS RET_6,
    lag(vol_yes, 6) OVER w AS VOL_YES_6,
    lag(vol_no, 6) OVER w AS VOL_NO_6,
    lag(v, 6) OVER w AS VOL_TOTAL_6,
    lag(ret, 7) OVER w AS RET_7,
    lag(vol_yes, 7) OVER w AS VOL_YES_7,
    lag(vol_no, 7) OVER w AS VOL_NO_7,
    lag(v, 7) OVER w AS VOL_TOTAL_7,
    lag(ret, 8) OVER w AS RET_8,
    lag(vol_yes, 8) OVER w AS VOL_YES_8,
    lag(vol_no, 8) OVER w AS VOL_NO_8,
    lag(v, 8) OVER w AS VOL_TOTAL_8,
    lag(ret, 9) OVER w AS RET_9,
    lag(vol_yes, 9) OVER w AS VOL_YES_9,
    lag(vol_no, 9) OVER w AS VOL_NO_9,
    lag(v, 9) OVER w AS VOL_TOTAL_9,
    lag(ret, 10) OVER w AS RET_10,
    lag(vol_yes, 10) OVER w AS VOL_YES_10,
    lag(vol_no, 10) OVER w AS VOL_NO_10,
    lag(v, 10) OVER w AS VOL_TOTAL_10,
    CASE WHEN count(ret) OVER w5 = 5 THEN avg(ret) OVER w5 END AS RET_MEAN_5,
    CASE WHEN count(ret) OVER w5 = 5 THEN stddev_samp(ret) OVER w5 END AS RET_STD_5,
    CASE WHEN count(v) OVER w5 = 5 THEN avg(v) OVER w5 END AS VOL_MEAN_5,
    CASE WHEN count(ret) OVER w10 = 10 THEN avg(ret) OVER w10 END AS RET_MEAN_10,
    CASE WHEN count(ret) OVER w10 = 10 THEN stddev_samp(ret) OVER w10 END AS RET_STD_10,
    CASE WHEN count(v) OVER w10 = 10 THEN avg(v) OVER w10 END AS VOL_MEAN_10,
    (lag(p) OVER w - 50.0) / 50.0 AS DIST_50,
    CASE WHEN count(p) OVER w20 = 20
        THEN (lag(p) OVER w - min(p) OVER w20) / (max(p) OVER w20 - min(p) OVER w20 + 1e-9) END AS DIST_MIN_20,
    CASE WHEN count(p) OVER w20 = 20
        THEN (max(p) OVER w20 - lag(p) OVER w) / (max(p) OVER w20 - min(p) OVER w20 + 1e-9) END AS DIST_MAX_20,
    lag((vol_yes - vol_no) / (v + 1e-9)) OVER w AS VOL_IMBALANCE,
    COALESCE(lead(ret) OVER w, 0.0) AS label
FROM (
    SELECT *, pf / lag(pf) OVER (PARTITION BY ticker ORDER BY bar_end) - 1 AS ret
    FROM (
        SELECT series, ticker, ts, bar_end, vol_yes, vol_no,
            NULLIF(price, 0.0) AS p,
            NULLIF(vol_total, 0.0) AS v,
            last_value(NULLIF(price, 0.0) IGNORE NULLS) OVER (
                PARTITION BY ticker ORDER BY bar_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pf
        FROM {panel}
    )
)
WINDOW
    w AS (PARTITION BY ticker ORDER BY bar_end),
    w5 AS (PARTITION BY ticker ORDER BY bar_end ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    w10 AS (PARTITION BY ticker ORDER BY bar_end ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
    w20 AS (PARTITION BY ticker ORDER BY bar_end ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
