-- uses: market_panel, contract_bars = bar_features(panel=market_panel)
SELECT * FROM contract_bars
