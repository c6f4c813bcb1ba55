"""Export jobs: result files written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpanel.models import linear
from evpanel.operators import reports as rep
from evpanel.operators import splits
from evpanel.plans import modeling, queries, tables
from evpanel.schemas import FEATURES
from evpanel.session import scratch_path
from evpanel.sinks import files
from evpanel.sinks.tables import write_table


def results_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the last-return rule's predictions and ticker totals as CSV and
    read the predictions back."""
    out = out_dir or scratch_path(spark, "results")
    preds = write_table(queries.momentum_backtest(spark, root), scratch_path(spark, "predictions"))
    files.write_ticker_totals_csv(rep.ticker_totals(preds), out)
    return files.read_predictions_csv(spark, files.write_predictions_csv(preds, out))


def report_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each series' report as JSON: how its linear model did out of sample
    with the penalty found on held-out rows, and that penalty with its loss.

    Returns the documents as they were written."""
    features = write_table(tables.pooled(spark, root, modeling.MIN_OBS), scratch_path(spark, "features"))
    split = splits.holdout_split(features, modeling.VAL_RATIO)
    best = write_table(linear.holdout_errors(split, FEATURES, modeling.PENALTIES).where("best"), scratch_path(spark, "best-penalties"))
    schedule = splits.refit_schedule(splits.trading_calendar(features, modeling.MIN_TRAIN), modeling.MIN_TRAIN, 1)
    fits = linear.expanding_fits(features, schedule, FEATURES, best.select("series", "penalty"))
    report = rep.series_report(write_table(linear.walk_forward(features, schedule, fits, FEATURES), scratch_path(spark, "predictions")))
    documents = files.report_documents(report, best.select("series", F.col("mse").alias("best_loss"), "penalty"))
    path = files.write_report_json(documents, out_dir or scratch_path(spark, "reports"))
    return spark.read.text(path).select("series", F.col("value").alias("document"))
