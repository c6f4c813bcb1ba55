-- uses: candle_bars
-- Bars of the requested contract.
SELECT * FROM candle_bars WHERE ticker = 'OLMEX-26JUN30-T5000.0'
