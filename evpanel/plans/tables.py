"""Shared building blocks of the jobs: landed tables to bars, trades, panels
and features. Every job starts from a folder of landed tables (``root``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evpanel.operators import features as feat
from evpanel.operators import panel as pan
from evpanel.sources import landed


def bars(spark: SparkSession, root: str) -> DataFrame:
    return landed.candle_bars(landed.read_landed(spark, root, "candle_pages"))


def trades(spark: SparkSession, root: str) -> DataFrame:
    return landed.trade_records(landed.read_landed(spark, root, "trade_log"))


def side_volume(spark: SparkSession, root: str) -> DataFrame:
    return pan.daily_side_volume(landed.trade_amounts(landed.read_landed(spark, root, "trade_log")))


def panel(spark: SparkSession, root: str) -> DataFrame:
    """The pooled daily panel: bars left-joined to daily side volume."""
    return pan.daily_panel(bars(spark, root), side_volume(spark, root))


def contract_panel(spark: SparkSession, root: str) -> DataFrame:
    """The per-contract panel: forward-filled bars with day-aligned volume."""
    return pan.market_panel(bars(spark, root), side_volume(spark, root), align="day")


def all_bar_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.bar_features(panel(spark, root))


def pooled(spark: SparkSession, root: str, min_obs: int = 30) -> DataFrame:
    return feat.pooled_features(panel(spark, root), min_obs=min_obs)


def contract_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.ticker_features(contract_panel(spark, root))
