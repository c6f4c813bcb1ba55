-- uses: ticker_pnl
SELECT series, CAST(rank AS INTEGER) AS rank, ticker, right(ticker, 12) AS label, total_pnl, total_pnl >= 0 AS gain
FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY total_pnl DESC, ticker ASC) AS rank FROM ticker_pnl)
WHERE rank <= 20
