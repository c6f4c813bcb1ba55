-- One row per request: the last value of each known feature name, validated and parsed.
SELECT request_id, series, model_alias, valid,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_1) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_1) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_1) AS DOUBLE) END AS RET_1,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_1) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_1) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_1) AS DOUBLE) END AS VOL_YES_1,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_1) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_1) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_1) AS DOUBLE) END AS VOL_NO_1,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_1) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_1) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_1) AS DOUBLE) END AS VOL_TOTAL_1,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_2) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_2) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_2) AS DOUBLE) END AS RET_2,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_2) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_2) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_2) AS DOUBLE) END AS VOL_YES_2,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_2) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_2) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_2) AS DOUBLE) END AS VOL_NO_2,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_2) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_2) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_2) AS DOUBLE) END AS VOL_TOTAL_2,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_3) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_3) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_3) AS DOUBLE) END AS RET_3,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_3) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_3) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_3) AS DOUBLE) END AS VOL_YES_3,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_3) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_3) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_3) AS DOUBLE) END AS VOL_NO_3,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_3) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_3) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_3) AS DOUBLE) END AS VOL_TOTAL_3,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_4) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_4) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_4) AS DOUBLE) END AS RET_4,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_4) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_4) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_4) AS DOUBLE) END AS VOL_YES_4,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_4) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_4) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_4) AS DOUBLE) END AS VOL_NO_4,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_4) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_4) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_4) AS DOUBLE) END AS VOL_TOTAL_4,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_5) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_5) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_5) AS DOUBLE) END AS RET_5,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_5) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_5) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_5) AS DOUBLE) END AS VOL_YES_5,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_5) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_5) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_5) AS DOUBLE) END AS VOL_NO_5,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_5) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_5) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_5) AS DOUBLE) END AS VOL_TOTAL_5,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_6) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_6) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_6) AS DOUBLE) END AS RET_6,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_6) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_6) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_6) AS DOUBLE) END AS VOL_YES_6,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_6) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_6) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_6) AS DOUBLE) END AS VOL_NO_6,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_6) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_6) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_6) AS DOUBLE) END AS VOL_TOTAL_6,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_7) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_7) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_7) AS DOUBLE) END AS RET_7,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_7) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_7) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_7) AS DOUBLE) END AS VOL_YES_7,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_7) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_7) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_7) AS DOUBLE) END AS VOL_NO_7,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_7) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_7) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_7) AS DOUBLE) END AS VOL_TOTAL_7,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_8) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_8) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_8) AS DOUBLE) END AS RET_8,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_8) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_8) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_8) AS DOUBLE) END AS VOL_YES_8,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_8) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_8) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_8) AS DOUBLE) END AS VOL_NO_8,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_8) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_8) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_8) AS DOUBLE) END AS VOL_TOTAL_8,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_9) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_9) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_9) AS DOUBLE) END AS RET_9,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_9) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_9) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_9) AS DOUBLE) END AS VOL_YES_9,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_9) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_9) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_9) AS DOUBLE) END AS VOL_NO_9,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_9) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_9) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_9) AS DOUBLE) END AS VOL_TOTAL_9,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_10) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_10) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_10) AS DOUBLE) END AS RET_10,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_YES_10) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_YES_10) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_YES_10) AS DOUBLE) END AS VOL_YES_10,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_NO_10) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_NO_10) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_NO_10) AS DOUBLE) END AS VOL_NO_10,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_TOTAL_10) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_TOTAL_10) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_TOTAL_10) AS DOUBLE) END AS VOL_TOTAL_10,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_MEAN_5) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_MEAN_5) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_MEAN_5) AS DOUBLE) END AS RET_MEAN_5,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_STD_5) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_STD_5) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_STD_5) AS DOUBLE) END AS RET_STD_5,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_MEAN_5) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_MEAN_5) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_MEAN_5) AS DOUBLE) END AS VOL_MEAN_5,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_MEAN_10) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_MEAN_10) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_MEAN_10) AS DOUBLE) END AS RET_MEAN_10,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_RET_STD_10) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_RET_STD_10) AS DOUBLE)) THEN TRY_CAST(trim(t_RET_STD_10) AS DOUBLE) END AS RET_STD_10,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_MEAN_10) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_MEAN_10) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_MEAN_10) AS DOUBLE) END AS VOL_MEAN_10,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_DIST_50) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_DIST_50) AS DOUBLE)) THEN TRY_CAST(trim(t_DIST_50) AS DOUBLE) END AS DIST_50,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_DIST_MIN_20) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_DIST_MIN_20) AS DOUBLE)) THEN TRY_CAST(trim(t_DIST_MIN_20) AS DOUBLE) END AS DIST_MIN_20,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_DIST_MAX_20) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_DIST_MAX_20) AS DOUBLE)) THEN TRY_CAST(trim(t_DIST_MAX_20) AS DOUBLE) END AS DIST_MAX_20,
    CASE WHEN valid AND NOT isnan(TRY_CAST(trim(t_VOL_IMBALANCE) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(t_VOL_IMBALANCE) AS DOUBLE)) THEN TRY_CAST(trim(t_VOL_IMBALANCE) AS DOUBLE) END AS VOL_IMBALANCE
FROM (
    SELECT *,
        (t_RET_1 IS NULL OR regexp_full_match(t_RET_1, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_1 IS NULL OR regexp_full_match(t_VOL_YES_1, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_1 IS NULL OR regexp_full_match(t_VOL_NO_1, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_1 IS NULL OR regexp_full_match(t_VOL_TOTAL_1, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_2 IS NULL OR regexp_full_match(t_RET_2, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_2 IS NULL OR regexp_full_match(t_VOL_YES_2, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_2 IS NULL OR regexp_full_match(t_VOL_NO_2, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_2 IS NULL OR regexp_full_match(t_VOL_TOTAL_2, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_3 IS NULL OR regexp_full_match(t_RET_3, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_3 IS NULL OR regexp_full_match(t_VOL_YES_3, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_3 IS NULL OR regexp_full_match(t_VOL_NO_3, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_3 IS NULL OR regexp_full_match(t_VOL_TOTAL_3, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_4 IS NULL OR regexp_full_match(t_RET_4, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_4 IS NULL OR regexp_full_match(t_VOL_YES_4, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_4 IS NULL OR regexp_full_match(t_VOL_NO_4, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_4 IS NULL OR regexp_full_match(t_VOL_TOTAL_4, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_5 IS NULL OR regexp_full_match(t_RET_5, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_5 IS NULL OR regexp_full_match(t_VOL_YES_5, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_5 IS NULL OR regexp_full_match(t_VOL_NO_5, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_5 IS NULL OR regexp_full_match(t_VOL_TOTAL_5, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_6 IS NULL OR regexp_full_match(t_RET_6, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_6 IS NULL OR regexp_full_match(t_VOL_YES_6, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_6 IS NULL OR regexp_full_match(t_VOL_NO_6, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_6 IS NULL OR regexp_full_match(t_VOL_TOTAL_6, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_7 IS NULL OR regexp_full_match(t_RET_7, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_7 IS NULL OR regexp_full_match(t_VOL_YES_7, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_7 IS NULL OR regexp_full_match(t_VOL_NO_7, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_7 IS NULL OR regexp_full_match(t_VOL_TOTAL_7, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_8 IS NULL OR regexp_full_match(t_RET_8, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_8 IS NULL OR regexp_full_match(t_VOL_YES_8, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_8 IS NULL OR regexp_full_match(t_VOL_NO_8, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_8 IS NULL OR regexp_full_match(t_VOL_TOTAL_8, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_9 IS NULL OR regexp_full_match(t_RET_9, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_9 IS NULL OR regexp_full_match(t_VOL_YES_9, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_9 IS NULL OR regexp_full_match(t_VOL_NO_9, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_9 IS NULL OR regexp_full_match(t_VOL_TOTAL_9, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_10 IS NULL OR regexp_full_match(t_RET_10, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_YES_10 IS NULL OR regexp_full_match(t_VOL_YES_10, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_NO_10 IS NULL OR regexp_full_match(t_VOL_NO_10, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_TOTAL_10 IS NULL OR regexp_full_match(t_VOL_TOTAL_10, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_MEAN_5 IS NULL OR regexp_full_match(t_RET_MEAN_5, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_STD_5 IS NULL OR regexp_full_match(t_RET_STD_5, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_MEAN_5 IS NULL OR regexp_full_match(t_VOL_MEAN_5, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_MEAN_10 IS NULL OR regexp_full_match(t_RET_MEAN_10, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_RET_STD_10 IS NULL OR regexp_full_match(t_RET_STD_10, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_MEAN_10 IS NULL OR regexp_full_match(t_VOL_MEAN_10, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_DIST_50 IS NULL OR regexp_full_match(t_DIST_50, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_DIST_MIN_20 IS NULL OR regexp_full_match(t_DIST_MIN_20, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_DIST_MAX_20 IS NULL OR regexp_full_match(t_DIST_MAX_20, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*'))
        AND (t_VOL_IMBALANCE IS NULL OR regexp_full_match(t_VOL_IMBALANCE, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*')) AS valid
    FROM (
        SELECT request_id, series, COALESCE(model_alias, 'production') AS model_alias,
        list_filter(params, lambda p: p.name = 'RET_1')[-1].value AS t_RET_1,
        list_filter(params, lambda p: p.name = 'VOL_YES_1')[-1].value AS t_VOL_YES_1,
        list_filter(params, lambda p: p.name = 'VOL_NO_1')[-1].value AS t_VOL_NO_1,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_1')[-1].value AS t_VOL_TOTAL_1,
        list_filter(params, lambda p: p.name = 'RET_2')[-1].value AS t_RET_2,
        list_filter(params, lambda p: p.name = 'VOL_YES_2')[-1].value AS t_VOL_YES_2,
        list_filter(params, lambda p: p.name = 'VOL_NO_2')[-1].value AS t_VOL_NO_2,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_2')[-1].value AS t_VOL_TOTAL_2,
        list_filter(params, lambda p: p.name = 'RET_3')[-1].value AS t_RET_3,
        list_filter(params, lambda p: p.name = 'VOL_YES_3')[-1].value AS t_VOL_YES_3,
        list_filter(params, lambda p: p.name = 'VOL_NO_3')[-1].value AS t_VOL_NO_3,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_3')[-1].value AS t_VOL_TOTAL_3,
        list_filter(params, lambda p: p.name = 'RET_4')[-1].value AS t_RET_4,
        list_filter(params, lambda p: p.name = 'VOL_YES_4')[-1].value AS t_VOL_YES_4,
        list_filter(params, lambda p: p.name = 'VOL_NO_4')[-1].value AS t_VOL_NO_4,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_4')[-1].value AS t_VOL_TOTAL_4,
        list_filter(params, lambda p: p.name = 'RET_5')[-1].value AS t_RET_5,
        list_filter(params, lambda p: p.name = 'VOL_YES_5')[-1].value AS t_VOL_YES_5,
        list_filter(params, lambda p: p.name = 'VOL_NO_5')[-1].value AS t_VOL_NO_5,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_5')[-1].value AS t_VOL_TOTAL_5,
        list_filter(params, lambda p: p.name = 'RET_6')[-1].value AS t_RET_6,
        list_filter(params, lambda p: p.name = 'VOL_YES_6')[-1].value AS t_VOL_YES_6,
        list_filter(params, lambda p: p.name = 'VOL_NO_6')[-1].value AS t_VOL_NO_6,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_6')[-1].value AS t_VOL_TOTAL_6,
        list_filter(params, lambda p: p.name = 'RET_7')[-1].value AS t_RET_7,
        list_filter(params, lambda p: p.name = 'VOL_YES_7')[-1].value AS t_VOL_YES_7,
        list_filter(params, lambda p: p.name = 'VOL_NO_7')[-1].value AS t_VOL_NO_7,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_7')[-1].value AS t_VOL_TOTAL_7,
        list_filter(params, lambda p: p.name = 'RET_8')[-1].value AS t_RET_8,
        list_filter(params, lambda p: p.name = 'VOL_YES_8')[-1].value AS t_VOL_YES_8,
        list_filter(params, lambda p: p.name = 'VOL_NO_8')[-1].value AS t_VOL_NO_8,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_8')[-1].value AS t_VOL_TOTAL_8,
        list_filter(params, lambda p: p.name = 'RET_9')[-1].value AS t_RET_9,
        list_filter(params, lambda p: p.name = 'VOL_YES_9')[-1].value AS t_VOL_YES_9,
        list_filter(params, lambda p: p.name = 'VOL_NO_9')[-1].value AS t_VOL_NO_9,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_9')[-1].value AS t_VOL_TOTAL_9,
        list_filter(params, lambda p: p.name = 'RET_10')[-1].value AS t_RET_10,
        list_filter(params, lambda p: p.name = 'VOL_YES_10')[-1].value AS t_VOL_YES_10,
        list_filter(params, lambda p: p.name = 'VOL_NO_10')[-1].value AS t_VOL_NO_10,
        list_filter(params, lambda p: p.name = 'VOL_TOTAL_10')[-1].value AS t_VOL_TOTAL_10,
        list_filter(params, lambda p: p.name = 'RET_MEAN_5')[-1].value AS t_RET_MEAN_5,
        list_filter(params, lambda p: p.name = 'RET_STD_5')[-1].value AS t_RET_STD_5,
        list_filter(params, lambda p: p.name = 'VOL_MEAN_5')[-1].value AS t_VOL_MEAN_5,
        list_filter(params, lambda p: p.name = 'RET_MEAN_10')[-1].value AS t_RET_MEAN_10,
        list_filter(params, lambda p: p.name = 'RET_STD_10')[-1].value AS t_RET_STD_10,
        list_filter(params, lambda p: p.name = 'VOL_MEAN_10')[-1].value AS t_VOL_MEAN_10,
        list_filter(params, lambda p: p.name = 'DIST_50')[-1].value AS t_DIST_50,
        list_filter(params, lambda p: p.name = 'DIST_MIN_20')[-1].value AS t_DIST_MIN_20,
        list_filter(params, lambda p: p.name = 'DIST_MAX_20')[-1].value AS t_DIST_MAX_20,
        list_filter(params, lambda p: p.name = 'VOL_IMBALANCE')[-1].value AS t_VOL_IMBALANCE
        FROM score_requests
    )
)
