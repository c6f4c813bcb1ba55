"""Weighted rendezvous sharding of records by a stable key.

Every (key, shard) pair gets a pseudo-random draw that depends on nothing
else; a record goes to the shard with the best weighted draw. A new shard can
only win records for itself, so growing from n to n + 1 shards moves about one
record in n + 1 and none between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evpanel.llm.staging import staged

#: Groups within a shard that are numbered side by side.
NUMBERING_BUCKETS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a key; shard i takes a share in proportion to weights[i].

    Each shard draws u in (0, 1) from the hash of (key, shard) and the largest
    ``-weight / ln(u)`` wins. A null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(-float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard")))
    return (F.array_max(F.array(*draws)) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Give every record its shard and a gapless slot within it.

    Returns the input's columns and ``shard`` and ``slot`` (from 0), which
    replace input columns of those names. Slots follow no particular order of
    keys. Records of one key always share a shard. An empty table stays empty.

    The rows are stored with a number each, and slots are counted in two steps:
    within groups of these numbers, and over the few group totals. So no task ever
    orders a whole shard, or all rows of a frequent key.
    """
    taken = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    rows = records.select(
        F.struct(*taken).alias("record"),
        rendezvous_shard(records[key], weights).cast("int").alias("shard"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = staged(rows, "sharded-records").withColumn("bucket", F.col("row") % NUMBERING_BUCKETS)
    totals = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    totals = totals.select("shard", "bucket", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row")) - 1
    return (
        rows.withColumn("within", within)
        .join(totals, ["shard", "bucket"])
        .select("record.*", "shard", (F.col("before") + F.col("within")).alias("slot"))
    )
