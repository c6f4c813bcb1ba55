"""Walk-forward jobs of the linear return models, and their comparison with the
last-return rule."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpanel.models import halving, linear, own, per_ticker, store
from evpanel.operators import backtest, metrics, portfolio, reports, splits
from evpanel.operators.requests import DEFAULT_ALIAS, request_features
from evpanel.plans import tables
from evpanel.schemas import FEATURES, PREDICTION_COLUMNS
from evpanel.session import scratch_path
from evpanel.sinks.tables import write_table
from evpanel.sources.landed import read_landed

MIN_OBS = 30
MIN_TRAIN = 60
VAL_RATIO = 0.2
PENALTIES = [10.0**k for k in range(-8, 2)]
COMPARED = {
    "total_pnl": "total_pnl", "sharpe_ratio": "sharpe_ratio", "max_drawdown": "max_drawdown",
    "win_rate": "win_rate", "r2_test": "global_r2_test", "acc_test": "global_acc_test",
}


def _walk_forward(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Stored features and stored predictions; writes the quality of every refit."""
    features = write_table(tables.pooled(spark, root, MIN_OBS), scratch_path(spark, "features"))
    schedule = splits.refit_schedule(splits.trading_calendar(features, MIN_TRAIN), MIN_TRAIN, 1)
    fits = write_table(linear.expanding_fits(features, schedule, FEATURES), scratch_path(spark, "linear-fits"))
    predictions = write_table(
        linear.walk_forward(features, schedule, fits, FEATURES), scratch_path(spark, "linear-predictions")
    )
    first_day = predictions.where("date = fit_date").groupBy("series", "fit_date").agg(
        metrics.masked_r2("y_true", "y_hat").alias("r2_test"),
        metrics.direction_accuracy("y_true", "y_hat").alias("acc_test"),
    )
    quality = fits.drop("weights").join(first_day, ["series", "fit_date"], "left")
    write_table(quality, scratch_path(spark, "linear-fit-quality"))
    return features, predictions


def linear_walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample predictions of one linear model per series, refitted daily."""
    return _walk_forward(spark, root)[1]


def linear_walk_forward_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample predictions of one line per contract, refitted at every bar;
    each refit's R-squared is stored with them."""
    scored = linear.walk_forward_per_ticker(tables.contract_features(spark, root), MIN_TRAIN)
    return write_table(scored, scratch_path(spark, "ticker-predictions")).drop("r2_train")


def compare_prediction_sets(spark: SparkSession, root: str) -> DataFrame:
    """Performance of the linear model and the last-return rule on the same rows,
    one row per series and metric."""
    features, predictions = _walk_forward(spark, root)
    momentum = backtest.momentum_predictions(features).join(
        predictions.select("ticker", "bar_end"), ["ticker", "bar_end"], "left_semi"
    )
    both = predictions.select(*PREDICTION_COLUMNS).unionByName(momentum.select(*PREDICTION_COLUMNS))
    report = reports.performance_report(both, ("series", "model"))
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(column).alias("value")) for name, column in COMPARED.items()
    ])).alias("v")
    return (
        report.select("series", "model", values)
        .groupBy("series", F.col("v.metric").alias("metric"))
        .pivot("model", ["linear", "momentum"])
        .agg(F.first("v.value"))
    )


def allocation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What the daily allocation across a series' contracts would have earned on
    the linear model's predictions; the weights are stored."""
    weights = portfolio.l1_weights(_walk_forward(spark, root)[1].drop("signal", "pnl"))
    return reports.allocation_days(write_table(weights, scratch_path(spark, "allocation-weights")))


def own_model_allocation(spark: SparkSession, root: str, model: own.Model | None = None) -> DataFrame:
    """Allocate each series' evaluation day with the user's own model, by default
    the median of the last ten returns."""
    rows = splits.evaluation_slice(tables.pooled(spark, root, min_obs=0))
    scored = own.score(rows, model or own.MedianReturn())
    return portfolio.allocation(scored.withColumnsRenamed({"ts": "date", "label": "y_true"}))


def tune_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """Error of every penalty on each series' later, held-out rows."""
    split = splits.holdout_split(tables.pooled(spark, root, MIN_OBS), VAL_RATIO)
    return linear.holdout_errors(write_table(split, scratch_path(spark, "tuning-rows")), FEATURES, PENALTIES)


def tune_feature_groups(spark: SparkSession, root: str) -> DataFrame:
    """Try all kinds of features and penalties per series, fewer and fewer on more
    and more rows."""
    features = write_table(tables.pooled(spark, root, MIN_OBS), scratch_path(spark, "tuning-features"))
    return halving.tune_by_halving(features, PENALTIES, VAL_RATIO)


def tuned_ticker_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tune, backtest and report one model per contract on all features.

    Writes ``trials``, ``predictions`` and ``fits`` (R-squared and accuracy of
    every refit on its training rows) below ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "tuned-tickers")
    features = write_table(tables.contract_features(spark, root), scratch_path(spark, "ticker-features"))
    tuned = per_ticker.tuned_tickers(features, PENALTIES, MIN_TRAIN, VAL_RATIO)
    tuned = write_table(tuned, scratch_path(spark, "ticker-results"))
    keys = ["series", "ticker"]
    trials = write_table(tuned.select(*keys, F.inline("trials")), os.path.join(out, "trials"))
    rows = tuned.select(F.lit(linear.MODEL).alias("model"), *keys, F.inline("predictions"))
    write_table(rows.select(*keys, "bar_end", "r2_train", "acc_train"), os.path.join(out, "fits"))
    predictions = write_table(backtest.sign_pnl(rows).select(*PREDICTION_COLUMNS), os.path.join(out, "predictions"))
    best = trials.where("best").select(*keys, "penalty", F.col("mae").alias("val_mae"))
    return best.join(reports.ticker_report(predictions), keys)


def request_predictions(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save each series' final model, load the models and answer every
    valid scoring request."""
    path = model_dir or scratch_path(spark, "models")
    store.save_models(linear.whole_fits(tables.pooled(spark, root, MIN_OBS), FEATURES), path, DEFAULT_ALIAS)
    requests = request_features(read_landed(spark, root, "score_requests"))
    return store.answer_requests(requests, store.load_models(spark, path))
