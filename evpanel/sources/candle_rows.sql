-- Every landed candle with its page's fetch order.
SELECT page_id, fetched_at, ticker, c.end_period_ts AS end_period_ts, c.volume AS volume_text, c.price AS price_struct
FROM (
    SELECT page_id, fetched_at, m.market_ticker AS ticker, unnest(m.candlesticks) AS c
    FROM (SELECT page_id, fetched_at, unnest(markets) AS m FROM candle_pages)
)
