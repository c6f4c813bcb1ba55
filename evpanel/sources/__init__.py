"""Sources: landed exchange pages and the paged exchange fetch."""

from evpanel.sources.landed import (
    EmptyInputError,
    candle_bars,
    candle_rows,
    latest_candles,
    market_candles,
    market_listing,
    read_landed,
    require_listed,
    trade_records,
    typed_bars,
)

__all__ = [
    "EmptyInputError",
    "candle_bars",
    "candle_rows",
    "latest_candles",
    "market_candles",
    "market_listing",
    "read_landed",
    "require_listed",
    "trade_records",
    "typed_bars",
]
