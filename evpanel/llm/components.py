"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpanel.llm.staging import staged


def _with_least(links: DataFrame, least: DataFrame, end: str) -> DataFrame:
    """Join every link to the smallest neighbour of one of its ends.

    The inverted key gives the join its own exchanges, apart from those of the
    aggregation before it, so that adaptive execution can split a node with very
    many links.
    """
    inverted = F.bitwise_not(end).alias("key")
    return links.select("*", inverted).join(least.select(inverted, "m"), "key")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two long columns, a and b; direction and repetition do not
    matter. Returns node and component, one row per node; without links, no
    row.

    Every round first ties each node's larger neighbours to its smallest one,
    then does the same for its smaller neighbours. Links only ever move towards
    smaller nodes, so the rounds end with one star per component. Each step is
    an aggregation and a join: no task holds a node's whole neighbourhood, and
    only a count and a checksum reach the driver.
    """
    a, b = F.least("a", "b"), F.greatest("a", "b")
    state = staged(links.select(a.alias("a"), b.alias("b")).filter("a < b").distinct(), "links")
    before = None
    while True:
        check = state.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if check == before or not check["n"]:
            break
        before = check
        both = state.select(F.col("b").alias("u"), F.col("a").alias("v")).union(state.select("a", "b"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _with_least(both.filter("v > u"), least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = _with_least(large, least, "b").select(F.col("m"), F.explode(F.array("a", "b")).alias("v"))
        state = staged(small.filter("v > m").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct(), "links")
    members = state.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.union(state.select("a", "a").distinct().toDF("node", "component"))
