"""Daily panels: bars joined to daily traded notional per side.

A panel row is one bar of one ticker. Trades are reduced to (ticker, day)
before the join, so the join's size follows the number of bars, not trades.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpanel.functions.columns import zero_as_null
from evpanel.functions.windows import upto_row
from evpanel.schemas import PANEL_COLUMNS, PANEL_VALUE_COLUMNS


def trade_notional() -> F.Column:
    """Count times the yes price for a 'yes' taker, otherwise times the no price."""
    return F.when(
        F.col("taker_side") == "yes", F.col("count_fp") * F.col("yes_price_dollars")
    ).otherwise(F.col("count_fp") * F.col("no_price_dollars"))


def daily_side_volume(trades: DataFrame) -> DataFrame:
    """Daily notional per (ticker, UTC day) and taker side.

    Only 'yes' and 'no' takers count; a side without trades (or with only NULL
    counts and prices) gives 0. The aggregate is partial before the shuffle,
    so a hot ticker sends one partial sum per day and map task.
    """
    side = F.col("taker_side")
    val = trade_notional()
    return (
        trades.where(side.isin("yes", "no"))
        .groupBy("series", "ticker", F.col("day").alias("ts"))
        .agg(
            F.coalesce(F.sum(F.when(side == "yes", val)), F.lit(0.0)).alias("vol_yes"),
            F.coalesce(F.sum(F.when(side == "no", val)), F.lit(0.0)).alias("vol_no"),
        )
    )


def _finish_panel(joined: DataFrame) -> DataFrame:
    filled = joined.select(
        "series",
        "ticker",
        "ts",
        "bar_end",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PANEL_VALUE_COLUMNS + ["vol_yes", "vol_no"]],
    )
    return filled.withColumn("vol_total", F.col("vol_yes") + F.col("vol_no")).select(*PANEL_COLUMNS)


def daily_panel(bars: DataFrame, volume: DataFrame) -> DataFrame:
    """Left join of bars to daily side volume on (ticker, UTC day of bar_end).

    Every remaining NULL becomes 0, as the pooled panel treats a missing value
    as zero; zero prices are turned back into missing by ``zero_as_missing``.
    Two bars of a ticker on one day both receive that day's volume.
    """
    vol = volume.select("series", "ticker", "ts", "vol_yes", "vol_no")
    return _finish_panel(bars.join(vol, ["series", "ticker", "ts"], "left"))


def forward_fill_bars(bars: DataFrame) -> DataFrame:
    """Carry each bar column's last non-NULL value forward within a ticker."""
    w = upto_row()
    return bars.select(
        "series",
        "ticker",
        "bar_end",
        "ts",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in PANEL_VALUE_COLUMNS],
    )


def market_panel(bars: DataFrame, volume: DataFrame, align: str = "day") -> DataFrame:
    """Per-contract panel: forward-filled bars joined to daily side volume.

    ``align="day"`` matches a bar to the volume of its UTC day, so a bar ending
    at 05:00 UTC still gets its day's trades. ``align="exact"`` matches only
    bars that end exactly at midnight, as a timestamp-equality join would.
    """
    filled = forward_fill_bars(bars)
    vol = volume.select("series", "ticker", "ts", "vol_yes", "vol_no")
    if align == "day":
        joined = filled.join(vol, ["series", "ticker", "ts"], "left")
    elif align == "exact":
        vol = vol.withColumn("bar_end", F.col("ts").cast("timestamp")).drop("ts")
        joined = filled.join(vol, ["series", "ticker", "bar_end"], "left")
    else:
        raise ValueError(f"unknown align {align!r}")
    return _finish_panel(joined)


def lookback_filter(panel: DataFrame, as_of: dt.date | str, window_days: int) -> DataFrame:
    """Rows with ts in [as_of - window_days, as_of], both ends included.

    Apply it to the panel before features so that no feature sees older rows;
    the predicate on ``ts`` reaches the scan when the panel is a stored table.
    """
    end = F.to_date(F.lit(str(as_of)))
    start = F.date_sub(end, int(window_days))
    return panel.where(F.col("ts").between(start, end))


def zero_as_missing(panel: DataFrame) -> DataFrame:
    """Zero price and zero total volume become NULL; side volumes keep zeros."""
    return panel.withColumn("price", zero_as_null("price")).withColumn(
        "vol_total", zero_as_null("vol_total")
    )


def panel_profile(panel: DataFrame) -> DataFrame:
    """Rows, distinct tickers, distinct dates and date range per series."""
    return panel.groupBy("series").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("ticker").alias("n_tickers"),
        F.countDistinct("ts").alias("n_dates"),
        F.min("ts").alias("first_date"),
        F.max("ts").alias("last_date"),
    )
