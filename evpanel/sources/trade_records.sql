-- One record per trade id; copies carry the same trade fields.
SELECT
    trade_id,
    split_part(min(ticker), '-', 1) AS series,
    min(ticker) AS ticker,
    timezone('UTC', CAST(min(created_time) AS TIMESTAMPTZ)) AS created_time,
    CAST(timezone('UTC', CAST(min(created_time) AS TIMESTAMPTZ)) AS DATE) AS day,
    min(taker_side) AS taker_side,
    CAST(min(count_fp) AS DOUBLE) AS count_fp,
    CAST(min(yes_price_dollars) AS DOUBLE) AS yes_price_dollars,
    CAST(min(no_price_dollars) AS DOUBLE) AS no_price_dollars,
    timezone('UTC', min(fetched_at)) AS first_fetched_at
FROM trade_log
GROUP BY trade_id
