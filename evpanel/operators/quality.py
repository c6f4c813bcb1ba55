"""Quality of the landed trade feed, per landed page.

Every page of trades is checked for what the panel has to clean up: rows
repeated within the page (a page landed twice), trades already landed on an
earlier page (overlapping refetches), trades landed more than a day after
they happened, and rows missing a field the notional needs. Grouping is by
page, which holds at most one request's worth of trades, so a busy ticker
spreads over many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evpanel.functions.columns import series_of, to_double, utc_day, utc_instant

LATE_AFTER = "1 day"


def trade_landing_quality(trade_log: DataFrame) -> DataFrame:
    """One row per page. Rows are first reduced to one per page and trade, so
    that every figure of a page is a plain sum."""
    late = F.col("fetched_at") > utc_instant("created_time") + F.expr(f"INTERVAL {LATE_AFTER}")
    missing = (
        F.col("taker_side").isNull()
        | F.col("count_fp").isNull()
        | F.col("yes_price_dollars").isNull()
        | F.col("no_price_dollars").isNull()
    )
    landed = trade_log.groupBy("page_id", "trade_id", "ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fetched_at").alias("fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(late).alias("late"),
        F.count_if(missing).alias("n_missing"),
    )
    first_landing = F.min("fetched_at").over(Window.partitionBy("trade_id"))
    landed = landed.withColumn("seen_before", F.col("last_fetched_at") > first_landing)
    return landed.groupBy("page_id").agg(
        F.min("ticker").alias("ticker"),
        F.min("fetched_at").alias("fetched_at"),
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_trades"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_repeated_rows"),
        F.count_if("seen_before").alias("n_seen_before"),
        F.count_if("late").alias("n_late"),
        F.sum("n_missing").alias("n_missing_fields"),
    )


def candle_revisions(candles: DataFrame) -> DataFrame:
    """How candles changed between the first and the last page that lists them.

    One row per (ticker, period end) on at least two pages. If a page lists a
    candle twice, its later entry counts.
    """
    mean = to_double(F.col("price_struct")["mean_dollars"])
    rows = candles.where("ticker IS NOT NULL AND end_period_ts IS NOT NULL").select(
        "ticker", "end_period_ts", "page_id", "fetched_at", "entry",
        F.struct("fetched_at", F.coalesce(to_double("volume_text"), F.lit(0.0)).alias("volume"), mean.alias("mean")).alias("c"),
    )
    keys = ["ticker", "end_period_ts"]
    pages = rows.groupBy(*keys, "page_id", "fetched_at").agg(F.max_by("c", "entry").alias("c"))
    order = F.struct("fetched_at", "page_id")
    ends = pages.groupBy(*keys).agg(
        F.count("*").alias("n_pages"), F.min_by("c", order).alias("old"), F.max_by("c", order).alias("new")
    )
    changed = ends.where("n_pages > 1")
    old, new = F.col("old"), F.col("new")
    return changed.select(
        series_of("ticker").alias("series"),
        "ticker",
        F.timestamp_seconds("end_period_ts").alias("bar_end"),
        "n_pages",
        old["fetched_at"].alias("old_fetched_at"),
        new["fetched_at"].alias("new_fetched_at"),
        old["volume"].alias("old_volume"),
        new["volume"].alias("new_volume"),
        (new["volume"] - old["volume"]).alias("volume_change"),
        old["mean"].alias("old_mean"),
        new["mean"].alias("new_mean"),
        (new["mean"] - old["mean"]).alias("mean_change"),
    )


def landing_gaps(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Runs of days on which one feed shows trading that the other lacks.

    A bar covers the 24 hours before its end. Feed ``candles`` lacks a day with
    trades that no bar covers (quantity: their count); feed ``trades`` lacks
    the day on which a bar with volume starts that covers no trade (quantity:
    its volume). Trades meet one row per ticker and day, never each other.
    """
    day_length = F.expr("INTERVAL 24 HOURS")
    spans = bars.select("ticker", "volume", (F.col("bar_end") - day_length).alias("start"), "bar_end").withColumn(
        "day", utc_day("start")
    )
    # What bars cover of a day: its beginning up to ``until`` and its end from ``since`` on.
    ends = F.explode(F.array(
        F.struct("day", F.col("start").alias("since"), F.lit(None).cast("timestamp").alias("until")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(None).cast("timestamp").alias("since"), F.col("bar_end").alias("until")),
    )).alias("e")
    covered = spans.select("ticker", ends).groupBy("ticker", F.col("e.day").alias("day")).agg(
        F.min("e.since").alias("since"), F.max("e.until").alias("until")
    )
    at = F.col("created_time")
    inside = F.coalesce(at < F.col("until"), F.lit(False)) | F.coalesce(at >= F.col("since"), F.lit(False))
    no_bar = (
        trades.select("ticker", "day", "created_time", "count_fp")
        .join(covered, ["ticker", "day"], "left")
        .where(~inside)
        .groupBy("ticker", "day")
        .agg(F.coalesce(F.sum("count_fp"), F.lit(0.0)).alias("quantity"))
    )
    traded = trades.groupBy("ticker", "day").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    same_day = traded.select("ticker", "day", "last")
    next_day = traded.select("ticker", F.date_sub("day", 1).alias("day"), "first")
    has_trade = F.coalesce(F.col("last") >= F.col("start"), F.lit(False)) | F.coalesce(
        F.col("first") < F.col("bar_end"), F.lit(False)
    )
    no_trade = (
        spans.where("volume > 0")
        .join(same_day, ["ticker", "day"], "left")
        .join(next_day, ["ticker", "day"], "left")
        .where(~has_trade)
        .groupBy("ticker", "day")
        .agg(F.sum("volume").alias("quantity"))
    )
    lacking = no_bar.withColumn("feed", F.lit("candles")).unionByName(no_trade.withColumn("feed", F.lit("trades")))
    nth = F.row_number().over(Window.partitionBy("ticker", "feed").orderBy("day"))
    return (
        lacking.withColumn("run", F.date_sub("day", nth))  # equal on consecutive days
        .groupBy("ticker", "feed", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("n_days"),
            F.sum("quantity").alias("quantity"),
        )
        .select(series_of("ticker").alias("series"), "ticker", "feed", "first_day", "last_day", "n_days", "quantity")
    )
