"""How far the values of two tables differ, feature by feature.

The measure is the largest difference between the shares of values up to any
number. It needs running counts in value order, which are taken in pieces: the
values are dealt to ranges, counted within each range, and a range starts from
the sum of those before it. No task sees all values of a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evpanel.session import scratch_path
from evpanel.sinks.tables import write_table


def _long(rows: DataFrame, names: Sequence[str], side: str) -> DataFrame:
    """(series, feature, value, side) for every value, missing ones included."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]))
    return rows.select("series", pairs.alias("p")).select("series", "p.*", F.lit(side).alias("side"))


def feature_drift(asked: DataFrame, trained: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compare the features of requests with those a series' model was trained on.

    One row per series of ``asked`` and feature: n_requests (with a value),
    share_missing, n_train and drift, from 0 (both sides hold the same values
    equally often) to 1 (all of one side are below all of the other); drift is
    null if a side has no value.
    """
    spark = asked.sparkSession
    own = trained.join(asked.select("series").distinct(), "series", "left_semi")
    both = _long(asked, names, "asked").union(_long(own, names, "trained"))
    keys = ["series", "feature"]
    is_asked = F.col("side") == "asked"
    counted = both.groupBy(*keys, "value").agg(
        F.count(F.when(is_asked, 1)).alias("asked"), F.count(F.when(~is_asked, 1)).alias("trained")
    )
    ranges = counted.repartitionByRange(*keys, "value").withColumn("range", F.spark_partition_id())
    ranges = write_table(ranges, scratch_path(spark, "value-counts"))
    filled = ranges.where("value IS NOT NULL")

    sums = filled.groupBy(*keys, "range").agg(F.sum("asked").alias("asked_here"), F.sum("trained").alias("trained_here"))
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    starts = sums.select(
        *keys, "range",
        *[F.coalesce(F.sum(f"{s}_here").over(earlier), F.lit(0)).alias(f"{s}_before") for s in ("asked", "trained")],
        *[F.sum(f"{s}_here").over(whole).alias(f"{s}_all") for s in ("asked", "trained")],
    )
    upto = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    within = filled.select(*keys, "range", *[F.sum(s).over(upto).alias(s) for s in ("asked", "trained")])
    shares = [(F.col(f"{s}_before") + F.col(s)) / F.nullif(F.col(f"{s}_all"), F.lit(0)) for s in ("asked", "trained")]
    largest = within.join(starts, [*keys, "range"]).groupBy(*keys).agg(F.max(F.abs(shares[0] - shares[1])).alias("drift"))

    given = F.col("value").isNotNull()
    totals = ranges.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(given, F.col("asked"))), F.lit(0)).alias("n_requests"),
        F.sum("asked").alias("n_asked"),
        F.coalesce(F.sum(F.when(given, F.col("trained"))), F.lit(0)).alias("n_train"),
    )
    missing = (1 - F.col("n_requests") / F.col("n_asked")).alias("share_missing")
    return totals.join(largest, keys, "left").select(*keys, "n_requests", missing, "n_train", "drift")
