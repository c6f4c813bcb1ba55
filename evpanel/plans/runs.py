"""Requested training runs: which can start, and the results of those that can.

Panel rows of a run's series inside its lookback are tagged with the run id,
and features are computed with windows partitioned by (run_id, series, ticker),
so runs with different lags and lookbacks share one pass over the panel.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evpanel.models import linear
from evpanel.operators import features as feat
from evpanel.operators import reports, splits
from evpanel.plans import tables
from evpanel.schemas import feature_names, lag_feature_names
from evpanel.session import scratch_path
from evpanel.sinks import files
from evpanel.sinks.steps import StepLog
from evpanel.sinks.tables import write_table
from evpanel.sources import landed
from evpanel.sources.landed import EmptyInputError

RUN_KEYS = ("run_id", "series", "ticker")
RUN_COLUMNS = ["run_id", "series", "as_of", "window_days", "n_lags", "n_trials", "val_ratio", "min_train", "refit_freq"]
BASELINE_PENALTY = 1.0
RESULT_COLUMNS = [
    "n_days", "total_pnl", "mean_daily_pnl", "sharpe_ratio", "max_drawdown", "win_rate", "global_r2_test", "global_acc_test",
]


def _run_panel(panel: DataFrame, runs: DataFrame) -> DataFrame:
    start = F.date_sub(F.col("as_of"), F.col("window_days"))
    wanted = runs.select("run_id", "series", "as_of", "window_days")
    return panel.join(wanted, "series").where(F.col("ts").between(start, F.col("as_of")))


def _run_features(run_panel: DataFrame, runs: DataFrame, n_lags: int = 1) -> DataFrame:
    """Complete feature rows of every run, of tickers with enough of them.

    A row has all lags of its run if the rows just before it that have no gap
    are at least as many as the lags, whatever their number. ``n_lags`` is the
    number of lags returned.
    """
    feats = feat.bar_features(run_panel, n_lags, keys=RUN_KEYS)
    feats = feats.join(runs.select("run_id", "n_lags", "min_train"), "run_id")
    order = Window.partitionBy(*RUN_KEYS).orderBy("ts", "bar_end")
    before_has_gap = F.greatest(*[F.col(c).isNull() for c in lag_feature_names(1)])
    feats = feats.withColumn("position", F.row_number().over(order))
    last_gap = F.max(F.when(before_has_gap, F.col("position"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    feats = feats.withColumn("unbroken", F.col("position") - F.coalesce(last_gap, F.lit(0)))
    complete = F.col("unbroken") >= F.col("n_lags")
    for name in feature_names(0):
        complete = complete & F.col(name).isNotNull()
    counted = feat.with_history_count(feats.where(complete), RUN_KEYS)
    return counted.where(F.col("n_complete") >= F.col("min_train")).drop("position", "unbroken", "n_complete")


def _readiness(spark: SparkSession, root: str, runs: DataFrame, features: DataFrame) -> DataFrame:
    listing = landed.market_listing(landed.read_landed(spark, root, "market_pages"))
    n_tickers = listing.groupBy("series").agg(F.count(F.lit(1)).alias("n_tickers"))
    dates = features.groupBy("run_id").agg(F.countDistinct("ts").alias("n_dates"))
    counts = runs.join(n_tickers, "series", "left").join(dates, "run_id", "left").select(
        "run_id",
        "series",
        F.coalesce("n_tickers", F.lit(0)).cast("long").alias("n_tickers"),
        F.coalesce("n_dates", F.lit(0)).cast("long").alias("n_dates"),
        "min_train",
    )
    ready = (F.col("n_tickers") > 0) & (F.col("n_dates") >= F.col("min_train") + 10)
    return counts.withColumn("ready", ready).drop("min_train")


def run_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per requested run: listed tickers, feature dates and readiness; fails
    only when no run is ready."""
    runs = landed.read_landed(spark, root, "run_configs")
    features = _run_features(_run_panel(tables.panel(spark, root), runs), runs)
    checked = write_table(_readiness(spark, root, runs, features), scratch_path(spark, "run-readiness"))
    if checked.where("ready").isEmpty():
        raise EmptyInputError("no requested training run is ready")
    return checked


def as_series(features: DataFrame, *extra: str) -> DataFrame:
    """Every run's rows as a series of their own, named by the run id."""
    names = [c for c in features.columns if c not in ("run_id", "series", *RUN_COLUMNS)]
    return features.select(F.col("run_id").cast("string").alias("series"), *names, *extra)


def _backtest(
    features: DataFrame, runs: DataFrame, n_lags: int, penalties: Sequence[float] | DataFrame = (1.0,)
) -> DataFrame:
    """Walk-forward predictions of every run and penalty."""
    rows, names = as_series(features), feature_names(n_lags)
    run = F.col("run_id").cast("string").alias("series")
    calendar = splits.trading_calendar(rows).join(runs.select(run, "min_train", "refit_freq"), "series")
    schedule = splits.refit_schedule(calendar, F.col("min_train"), F.col("refit_freq"))
    fits = linear.expanding_fits(rows, schedule, names, penalties)
    return linear.walk_forward(rows, schedule, fits, names, ["penalty"])


def _lag_counts(runs: DataFrame) -> list[int]:
    """The numbers of lags asked for. Runs with equally many are fitted together,
    as a fit's cost grows with the square of its features."""
    return sorted(row[0] for row in runs.select("n_lags").distinct().collect())


def _with_lags(rows: DataFrame, runs: DataFrame, n_lags: int) -> DataFrame:
    return rows.join(runs.where(F.col("n_lags") == n_lags).select("run_id"), "run_id", "left_semi")


def union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _results(predictions: DataFrame) -> DataFrame:
    """Report fields per run and penalty."""
    report = reports.performance_report(predictions, ("series", "penalty"))
    return report.select(F.col("series").cast("long").alias("run_id"), "penalty", *RESULT_COLUMNS)


def _dataset_dates(run_panel: DataFrame) -> DataFrame:
    return run_panel.groupBy("run_id").agg(F.min("ts").alias("dataset_start"), F.max("ts").alias("dataset_end"))


def ready_run_features(spark: SparkSession, root: str) -> dict[int, DataFrame]:
    """Stored feature rows of the runs that are ready, by their number of lags."""
    runs = landed.read_landed(spark, root, "run_configs").select(*RUN_COLUMNS)
    run_panel = write_table(_run_panel(tables.panel(spark, root), runs), scratch_path(spark, "run-panel"))
    features = {
        n: write_table(_run_features(_with_lags(run_panel, runs, n), runs, n), scratch_path(spark, "run-features"))
        for n in _lag_counts(runs)
    }
    dates = union(rows.select("run_id", "ts") for rows in features.values())
    ready = write_table(_readiness(spark, root, runs, dates).where("ready").select("run_id"), scratch_path(spark, "ready-runs"))
    return {n: rows.join(ready, "run_id", "left_semi") for n, rows in features.items()}


def training_run_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Backtest every requested run that is ready, and record all runs.

    Writes the predictions and one record per run below ``out_dir``; a repeated
    job replaces both.
    """
    out = out_dir or scratch_path(spark, "training-runs")
    runs = landed.read_landed(spark, root, "run_configs").select(*RUN_COLUMNS)
    run_panel = write_table(_run_panel(tables.panel(spark, root), runs), scratch_path(spark, "run-panel"))
    features = {
        n: write_table(_run_features(_with_lags(run_panel, runs, n), runs, n), scratch_path(spark, "run-features"))
        for n in _lag_counts(runs)
    }
    dates = union(rows.select("run_id", "ts") for rows in features.values())
    readiness = write_table(_readiness(spark, root, runs, dates), scratch_path(spark, "run-readiness"))
    ready = readiness.where("ready").select("run_id")
    scored = union(_backtest(rows.join(ready, "run_id", "left_semi"), runs, n) for n, rows in features.items())
    predictions = write_table(scored.drop("penalty"), os.path.join(out, "predictions"))
    record = (
        runs.join(readiness.select("run_id", "n_tickers", "ready"), "run_id")
        .join(_dataset_dates(run_panel), "run_id", "left")
        .join(_results(predictions.withColumn("penalty", F.lit(1.0))), "run_id", "left")
        .select(*RUN_COLUMNS, "n_tickers", "ready", "dataset_start", "dataset_end", *RESULT_COLUMNS)
    )
    return write_table(record, os.path.join(out, "runs"))


def run_penalties(runs: DataFrame) -> DataFrame:
    """The penalties that each run tries: from 10 down to nearly 1e-8, evenly
    spread on a logarithmic scale."""
    trials = runs.where("n_trials > 0").select("run_id", "n_trials", F.explode(F.sequence(F.lit(0), F.col("n_trials") - 1)).alias("trial"))
    penalty = F.pow(F.lit(10.0), 1 - 9 * F.col("trial") / F.col("n_trials"))
    return trials.select("run_id", "trial", penalty.alias("penalty"))


def tuned_training_runs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Carry out every requested run that is ready: tune, backtest, report, and
    fit and save the final model.

    Below ``out_dir`` stand the table of finished steps and the folders that it
    names: ``trials`` (penalty and loss), ``predictions`` of the tuned and the
    baseline penalty, ``results``, ``reports`` (one JSON document per run),
    ``models``, and ``log`` (see ``run_log``). A job that is started again with
    the same ``out_dir`` goes on after the last finished step.
    """
    steps = StepLog(spark, out_dir or scratch_path(spark, "tuned-runs"))
    runs = steps.table("runs", lambda: landed.read_landed(spark, root, "run_configs").select(*RUN_COLUMNS))
    run_panel = steps.table("panel", lambda: _run_panel(tables.panel(spark, root), runs))
    features = {
        n: steps.table(f"features-{n}", lambda n=n: _run_features(_with_lags(run_panel, runs, n), runs, n))
        for n in _lag_counts(runs)
    }
    dates = union(rows.select("run_id", "ts") for rows in features.values())
    readiness = steps.table("readiness", lambda: _readiness(spark, root, runs, dates))
    ready = readiness.where("ready").select("run_id")
    run = F.col("run_id").cast("string").alias("series")
    tried = run_penalties(runs)

    def errors(n_lags: int, rows: DataFrame) -> DataFrame:
        own = rows.join(ready, "run_id", "left_semi").join(runs.select("run_id", "val_ratio"), "run_id")
        split = splits.holdout_split(as_series(own, "val_ratio"), F.col("val_ratio"))
        return linear.holdout_errors(split, feature_names(n_lags), tried.select(run, "penalty"))

    def trials() -> DataFrame:
        found = union(errors(n, rows) for n, rows in features.items())
        return found.withColumn("run_id", F.col("series").cast("long")).drop("series").join(tried, ["run_id", "penalty"])

    tuned = steps.table("trials", trials).where("best").select("run_id", "penalty", F.col("mse").alias("val_mse"))
    compared = tuned.select(run, "penalty").union(tuned.select(run, F.lit(BASELINE_PENALTY)))

    def chosen(n_lags: int) -> DataFrame:
        return features[n_lags].join(tuned.select("run_id"), "run_id", "left_semi")

    predictions = steps.table("predictions", lambda: union(_backtest(chosen(n), runs, n, compared) for n in features))

    def results() -> DataFrame:
        found = _results(predictions)
        baseline = found.where(F.col("penalty") == BASELINE_PENALTY).select("run_id", F.col("total_pnl").alias("baseline_pnl"))
        best = tuned.join(found, ["run_id", "penalty"], "left").join(baseline, "run_id", "left")
        return readiness.select("run_id", "series", "ready").join(best, "run_id", "left").select(
            "run_id", "series", "ready", "penalty", "val_mse", *RESULT_COLUMNS, "baseline_pnl"
        )

    done = steps.table("results", results)
    best = done.select("run_id", F.col("val_mse").alias("best_loss"), "penalty")
    documents = files.report_documents(done.where("ready").drop("ready", "penalty", "val_mse"), best, "run_id")
    steps.run("reports", lambda path: files.write_report_json(documents, path, "run_id"))
    final = [linear.whole_fits(as_series(chosen(n)), feature_names(n), tuned.select(run, "penalty")) for n in features]
    steps.table("models", lambda: union(final).withColumnRenamed("series", "run_id"))
    steps.table("log", lambda: _log_rows(runs, run_panel, steps.table("trials", trials), done))
    return done


def _entries(rows: DataFrame, part: str, trial: Column, columns: Sequence[str]) -> DataFrame:
    """(run_id, trial, part, key, value) for every filled column of every row."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value")) for c in columns]))
    found = rows.select("run_id", trial.cast("int").alias("trial"), F.lit(part).alias("part"), pairs.alias("p"))
    return found.select("run_id", "trial", "part", "p.key", "p.value").where("value IS NOT NULL")


def _log_rows(runs: DataFrame, run_panel: DataFrame, trials: DataFrame, results: DataFrame) -> DataFrame:
    whole = F.lit(None)
    return union([
        _entries(runs, "parameters", whole, [c for c in RUN_COLUMNS if c != "run_id"]),
        _entries(_dataset_dates(run_panel), "dataset", whole, ["dataset_start", "dataset_end"]),
        _entries(trials, "trial", F.col("trial"), ["penalty", "mse"]),
        _entries(results, "report", whole, ["ready", "penalty", "val_mse", *RESULT_COLUMNS, "baseline_pnl"]),
    ])


def run_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """What there is to know about every requested run, as one row per key.

    Carries out the runs (or takes up the finished steps in ``out_dir``) and
    returns their log: parameters, dates of the data, one set of keys per trial,
    and the report. Keys without a value are left out.
    """
    out = out_dir or scratch_path(spark, "tuned-runs")
    tuned_training_runs(spark, root, out)
    return spark.read.parquet(StepLog(spark, out).paths["log"])
