"""Typed views over the landed exchange pages.

Landed tables keep the exchange's responses as they arrived: one row per page,
nested arrays of markets and candles, numbers written as text. The functions
here flatten them with explicit schemas and built-in casts, so that only the
needed nested fields are read from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpanel.functions.columns import series_of, to_double, utc_day, utc_instant
from evpanel.schemas import LANDED_SCHEMAS


class EmptyInputError(ValueError):
    """Raised when a job's input leaves nothing to work on."""


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet`` with its explicit schema."""
    path = os.path.join(root, f"{name}.parquet")
    schema = LANDED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def market_listing(market_pages: DataFrame) -> DataFrame:
    """Distinct (series, ticker) over every listed market of every page.

    A ticker listed on several pages or in several listing rounds appears once;
    entries without a ticker and empty pages add nothing.
    """
    return (
        market_pages.select("series", F.explode("markets").alias("m"))
        .select("series", F.col("m.ticker").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .dropDuplicates(["series", "ticker"])
    )


def require_listed(listing: DataFrame, series: str) -> DataFrame:
    """The tickers of one requested series; fails when the series lists none."""
    tickers = listing.where(F.col("series") == series)
    if tickers.isEmpty():
        raise EmptyInputError(f"series {series!r} lists no contracts")
    return tickers


def candle_rows(candle_pages: DataFrame) -> DataFrame:
    """Every landed candle with its page's fetch order, before deduplication."""
    markets = candle_pages.select("page_id", "fetched_at", F.posexplode("markets").alias("market", "m"))
    return markets.select(
        "page_id",
        "fetched_at",
        "market",
        F.col("m.market_ticker").alias("ticker"),
        F.posexplode("m.candlesticks").alias("candle", "c"),
    ).select(
        "page_id",
        "fetched_at",
        F.struct("market", "candle").alias("entry"),  # place on the page
        "ticker",
        F.col("c.end_period_ts").alias("end_period_ts"),
        F.col("c.volume").alias("volume_text"),
        F.col("c.price").alias("price_struct"),
    )


def typed_bars(candles: DataFrame) -> DataFrame:
    """Cast landed candle text to the bar columns (prices in dollars, price in cents)."""
    p = F.col("price_struct")
    mean = to_double(p["mean_dollars"])
    return candles.select(
        series_of("ticker").alias("series"),
        "ticker",
        F.timestamp_seconds("end_period_ts").alias("bar_end"),
        utc_day(F.timestamp_seconds("end_period_ts")).alias("ts"),
        to_double(p["open_dollars"]).alias("open"),
        to_double(p["high_dollars"]).alias("high"),
        to_double(p["low_dollars"]).alias("low"),
        to_double(p["close_dollars"]).alias("close"),
        mean.alias("mean"),
        F.coalesce(to_double("volume_text"), F.lit(0.0)).alias("volume"),
        (mean * F.lit(100.0)).alias("price"),
    )


def latest_candles(candles: DataFrame) -> DataFrame:
    """One candle per (ticker, period end): the one from the latest fetch, then
    the larger page id.

    ``max_by`` is a plain aggregate with a partial step, so the copies of a
    candle within a map task are combined before the shuffle on
    (ticker, end_period_ts).
    """
    order = F.struct("fetched_at", "page_id")
    return candles.groupBy("ticker", "end_period_ts").agg(
        F.max_by(F.struct("volume_text", "price_struct"), order).alias("c")
    ).select("ticker", "end_period_ts", "c.volume_text", "c.price_struct")


def candle_bars(candle_pages: DataFrame) -> DataFrame:
    """Flatten candle pages into one daily bar per ticker and period end.

    The latest fetch wins; a winning candle without a price struct removes the
    bar, whereas a price struct with all fields NULL is kept (a day without
    trades). Volume NULL becomes 0.
    """
    latest = latest_candles(candle_rows(candle_pages))
    return typed_bars(latest.where(F.col("price_struct").isNotNull()))


def market_candles(candle_pages: DataFrame, ticker: str) -> DataFrame:
    """Bars of one requested contract, with the same rules as ``candle_bars``.

    Only pages of the ticker's series are read, and the ticker filter is applied
    before deduplication, so only that market's candles are shuffled.
    """
    pages = candle_pages.where(F.col("series") == series_of(F.lit(ticker)))
    rows = candle_rows(pages).where(F.col("ticker") == F.lit(ticker))
    latest = latest_candles(rows)
    return typed_bars(latest.where(F.col("price_struct").isNotNull())).withColumn(
        "series", series_of(F.lit(ticker))
    )


def trade_records(trade_log: DataFrame) -> DataFrame:
    """One typed record per distinct trade_id.

    Copies of a trade carry the same fields, except that a landing may have
    lost a field (NULL); each field takes its non-NULL value over the copies,
    and the earliest landing time is kept. The dedup shuffle is keyed by the
    uniformly distributed trade id, so a hot ticker does not pile up in one
    task; the partial aggregate merges copies within a map task first. The ticker
    is part of the key, so a filter on it or on the series reaches the scan.
    """
    deduped = trade_log.groupBy("trade_id", "ticker").agg(
        F.min("created_time").alias("created_text"),
        F.min("taker_side").alias("taker_side"),
        F.min("count_fp").alias("count_text"),
        F.min("yes_price_dollars").alias("yes_text"),
        F.min("no_price_dollars").alias("no_text"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    created = utc_instant("created_text")
    return deduped.select(
        "trade_id",
        series_of("ticker").alias("series"),
        "ticker",
        created.alias("created_time"),
        utc_day(created).alias("day"),
        "taker_side",
        to_double("count_text").alias("count_fp"),
        to_double("yes_text").alias("yes_price_dollars"),
        to_double("no_text").alias("no_price_dollars"),
        "first_fetched_at",
    )


def trade_amounts(trade_log: DataFrame) -> DataFrame:
    """The day, side, count and prices of every trade, by the rules of
    ``trade_records``.

    Text is cast before copies are merged, so the aggregate holds numbers only
    and stays hash-based.
    """
    side = F.col("taker_side")
    rows = trade_log.select(
        "trade_id",
        "ticker",
        utc_day(utc_instant("created_time")).alias("day"),
        F.when(side == "yes", True).when(side == "no", False).alias("is_yes"),
        *[to_double(c).alias(c) for c in ("count_fp", "yes_price_dollars", "no_price_dollars")],
    )
    values = ["day", "is_yes", "count_fp", "yes_price_dollars", "no_price_dollars"]
    trades = rows.groupBy("trade_id", "ticker").agg(*[F.min(c).alias(c) for c in values])
    return trades.select(
        series_of("ticker").alias("series"),
        "ticker",
        "day",
        F.when(F.col("is_yes"), "yes").when(~F.col("is_yes"), "no").alias("taker_side"),
        "count_fp",
        "yes_price_dollars",
        "no_price_dollars",
    )
