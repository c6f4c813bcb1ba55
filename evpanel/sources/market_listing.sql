-- Distinct (series, ticker) over all listed markets of all pages.
SELECT DISTINCT series, m.ticker AS ticker
FROM (SELECT series, unnest(markets) AS m FROM market_pages)
WHERE m.ticker IS NOT NULL
