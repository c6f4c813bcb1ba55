"""Intermediate tables on the shared checkpoint folder, and batches of texts.

A staged table is written once as Parquet below ``spark.checkpoint.dir`` and
read back, so a lost executor repeats no finished step. The folder's owner
decides when its contents go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from evpanel.session import scratch_path


#: Bytes that a writing task holds before it puts them into its file.
ROW_GROUP_BYTES = 16 << 20


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and return the stored table."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Texts handed to a Python worker at once; texts are long rows.
TEXTS_PER_BATCH = 1000


def small_batches(docs: DataFrame) -> None:
    """Have Spark hand texts to Python in small batches from now on, so that a
    worker's memory follows a few texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= TEXTS_PER_BATCH:
        conf.set(setting, str(TEXTS_PER_BATCH))
