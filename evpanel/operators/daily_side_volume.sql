-- uses: trade_records
SELECT
    series,
    ticker,
    day AS ts,
    COALESCE(SUM(CASE WHEN taker_side = 'yes' THEN count_fp * yes_price_dollars END), 0.0) AS vol_yes,
    COALESCE(SUM(CASE WHEN taker_side = 'no' THEN count_fp * no_price_dollars END), 0.0) AS vol_no
FROM trade_records
WHERE taker_side IN ('yes', 'no')
GROUP BY series, ticker, day
