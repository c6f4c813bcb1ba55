-- uses: candle_rows
-- Latest fetch (then larger page id) per (ticker, period end); no price struct drops the bar.
SELECT
    split_part(ticker, '-', 1) AS series,
    ticker,
    make_timestamp(end_period_ts * 1000000) AS bar_end,
    CAST(make_timestamp(end_period_ts * 1000000) AS DATE) AS ts,
    CAST(price_struct.open_dollars AS DOUBLE) AS open,
    CAST(price_struct.high_dollars AS DOUBLE) AS high,
    CAST(price_struct.low_dollars AS DOUBLE) AS low,
    CAST(price_struct.close_dollars AS DOUBLE) AS close,
    CAST(price_struct.mean_dollars AS DOUBLE) AS mean,
    COALESCE(CAST(volume_text AS DOUBLE), 0.0) AS volume,
    CAST(price_struct.mean_dollars AS DOUBLE) * 100.0 AS price
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, end_period_ts ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM candle_rows
)
WHERE rn = 1 AND price_struct IS NOT NULL
