"""Column expressions and window specifications shared by the operators."""

from evpanel.functions.columns import (
    clean_sign,
    no_negative_zero,
    series_of,
    to_double,
    utc_day,
    utc_instant,
    zero_as_null,
)
from evpanel.functions.windows import full_window, ticker_window, prev_rows, upto_row

__all__ = [
    "clean_sign",
    "full_window",
    "no_negative_zero",
    "prev_rows",
    "series_of",
    "ticker_window",
    "to_double",
    "upto_row",
    "utc_day",
    "utc_instant",
    "zero_as_null",
]
