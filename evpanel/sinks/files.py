"""Result files: predictions and ticker totals as CSV, reports as JSON.

Writers replace their target folder (overwrite mode), so a re-run never adds
rows to an earlier run's output. CSV files carry a header; doubles are written
in Java's shortest round-trip form, so reading them back gives the same values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evpanel.schemas import PREDICTION_COLUMNS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_end", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("y_true", T.DoubleType()),
        T.StructField("y_hat", T.DoubleType()),
        T.StructField("signal", T.DoubleType()),
        T.StructField("pnl", T.DoubleType()),
    ]
)


def write_predictions_csv(predictions: DataFrame, out_dir: str) -> str:
    """Predictions as CSV with a header, one folder per (series, model)."""
    path = os.path.join(out_dir, "predictions")
    (
        predictions.select(*PREDICTION_COLUMNS)
        .hint("rebalance", "series", "model")
        .write.mode("overwrite")
        .partitionBy("series", "model")
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return path


def write_ticker_totals_csv(totals: DataFrame, out_dir: str) -> str:
    """Per-ticker total PnL as CSV with a header, one folder per series."""
    path = os.path.join(out_dir, "ticker_totals")
    (
        totals.select("series", "ticker", "total_pnl", "n_days")
        .hint("rebalance", "series")
        .write.mode("overwrite")
        .partitionBy("series")
        .option("header", True)
        .csv(path)
    )
    return path


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction CSVs back with their header; series and model come from the folders."""
    df = (
        spark.read.option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .schema(PREDICTION_SCHEMA)
        .csv(path)
    )
    return df.select(*PREDICTION_COLUMNS)


def report_documents(report: DataFrame, best: DataFrame | None = None, key: str = "series") -> DataFrame:
    """One JSON document per row of a report, with the fields of ``best`` (best_loss
    and the parameters found) where a search ran: its loss has 6 decimals."""
    fields = report
    if best is not None:
        params = F.struct(*[c for c in best.columns if c not in (key, "best_loss")]).alias("best_params")
        fields = report.join(best.select(key, F.round("best_loss", 6).alias("best_loss"), params), key, "left")
    return fields.select(key, F.to_json(F.struct(*fields.columns)).alias("document"))


def write_report_json(documents: DataFrame, out_dir: str, key: str = "series") -> str:
    """Write each document below a folder named by its key."""
    path = os.path.join(out_dir, "report")
    documents.select(key, "document").write.mode("overwrite").partitionBy(key).text(path)
    return path
