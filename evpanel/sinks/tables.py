"""Parquet tables written by the jobs and read back.

A job that produces a table writes it once to shared storage and continues
from the written copy: the lineage is cut (a lost executor recomputes nothing
upstream) and emptiness checks read the stored table instead of recomputing
the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evpanel.sources.landed import EmptyInputError


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored
    table with the original column order.

    A partitioned table's rows are rebalanced first: few files per partition
    value, and a large value split over several tasks.
    """
    columns = df.columns
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*columns)


def require_stored_rows(table: DataFrame, message: str) -> DataFrame:
    """Fail with ``message`` when a stored table holds no row."""
    if table.isEmpty():
        raise EmptyInputError(message)
    return table
