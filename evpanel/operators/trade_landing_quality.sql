-- Per landed trade page: rows, distinct trades, repeated rows, trades landed on an
-- earlier page first, trades landed over a day late, rows missing a field.
SELECT t.page_id,
    min(t.ticker) AS ticker,
    timezone('UTC', min(t.fetched_at)) AS fetched_at,
    count(*) AS n_rows,
    count(DISTINCT t.trade_id) AS n_trades,
    count(*) - count(DISTINCT t.trade_id) AS n_repeated_rows,
    count(DISTINCT CASE WHEN f.first_fetched_at < t.fetched_at THEN t.trade_id END) AS n_seen_before,
    count(DISTINCT CASE WHEN t.fetched_at > CAST(t.created_time AS TIMESTAMPTZ) + INTERVAL 1 DAY THEN t.trade_id END) AS n_late,
    count(*) FILTER (WHERE t.taker_side IS NULL OR t.count_fp IS NULL OR t.yes_price_dollars IS NULL
        OR t.no_price_dollars IS NULL) AS n_missing_fields
FROM trade_log t
JOIN (SELECT trade_id, min(fetched_at) AS first_fetched_at FROM trade_log GROUP BY trade_id) f
    ON t.trade_id = f.trade_id
GROUP BY t.page_id
