"""Window specifications over a ticker's bars.

Every feature is a function of the rows of one ticker in period-end order.
Frames count rows, not calendar days: a ticker with a missing day simply has
its neighbours next to each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

TICKER_KEYS = ("series", "ticker")


def ticker_window(keys: Sequence[str] = TICKER_KEYS, order: Sequence[str] = ("bar_end",)) -> WindowSpec:
    """Rows of one ticker, oldest first."""
    return Window.partitionBy(*keys).orderBy(*order)


def prev_rows(n: int, keys: Sequence[str] = TICKER_KEYS, order: Sequence[str] = ("bar_end",)) -> WindowSpec:
    """The n rows before the current one."""
    return ticker_window(keys, order).rowsBetween(-n, -1)


def upto_row(keys: Sequence[str] = TICKER_KEYS, order: Sequence[str] = ("bar_end",)) -> WindowSpec:
    """All rows up to and including the current one."""
    return ticker_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_window(
    agg: Callable[[Column], Column],
    x: str | Column,
    n: int,
    keys: Sequence[str] = TICKER_KEYS,
    order: Sequence[str] = ("bar_end",),
) -> Column:
    """agg over the previous n rows, NULL unless all n of them hold a value.

    Spark's aggregates skip NULLs, whereas a rolling statistic needs a full
    window; counting the non-NULL values restores that rule.
    """
    col = F.col(x) if isinstance(x, str) else x
    frame = prev_rows(n, keys, order)
    return F.when(F.count(col).over(frame) == n, agg(col).over(frame))
