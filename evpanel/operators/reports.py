"""Performance reports over prediction tables.

Daily PnL is the equal-weight mean over the rows of a (series, date); the PnL
curve and drawdown are running windows over a series' dates, whose number the
calendar bounds, so those windows stay small however many tickers trade.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evpanel.functions.columns import no_negative_zero
from evpanel.operators import metrics as M

REPORT_COLUMNS = [
    "series", "n_tickers", "n_days", "total_pnl", "mean_daily_pnl", "sharpe_ratio",
    "max_drawdown", "win_rate", "global_r2_test", "global_acc_test",
]

# Decimal places of the published report fields.
REPORT_DECIMALS = {
    "mean_daily_pnl": 6,
    "total_pnl": 4,
    "max_drawdown": 4,
    "global_r2_test": 4,
    "sharpe_ratio": 3,
    "win_rate": 3,
    "global_acc_test": 3,
}


def daily_pnl(predictions: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Mean PnL over the rows of each (keys, date); every row weighs the same."""
    return predictions.groupBy(*keys, "date").agg(
        F.avg("pnl").alias("daily_pnl"), F.count(F.lit(1)).alias("n_rows")
    )


def ticker_totals(predictions: DataFrame) -> DataFrame:
    """Total (not compounded) PnL and row count per ticker."""
    return predictions.groupBy("series", "ticker").agg(
        F.sum("pnl").alias("total_pnl"), F.count(F.lit(1)).alias("n_days")
    )


def ticker_pnl(predictions: DataFrame) -> DataFrame:
    """Ticker totals listed best first (ties by ticker); the global sort is
    for the listing only, other consumers use ``ticker_totals``."""
    return ticker_totals(predictions).orderBy(F.desc("total_pnl"), F.asc("ticker"))


def pnl_curve(daily: DataFrame, keys: tuple[str, ...] = ("series",), order: str = "date") -> DataFrame:
    """Running sum of daily PnL, its running peak (from the first day's value)
    and the drawdown below that peak."""
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    curve = daily.withColumn("cum_pnl", F.sum("daily_pnl").over(upto))
    curve = curve.withColumn("peak", F.max("cum_pnl").over(upto))
    return curve.withColumn("drawdown", no_negative_zero(F.col("cum_pnl") - F.col("peak")))


def series_sharpe(daily: DataFrame) -> DataFrame:
    return daily.groupBy("series").agg(
        M.sharpe_ratio("daily_pnl").alias("sharpe_ratio"), F.count(F.lit(1)).alias("n_days")
    )


def series_win_rate(daily: DataFrame) -> DataFrame:
    return daily.groupBy("series").agg(M.win_rate("daily_pnl").alias("win_rate"))


def series_r2(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("series").agg(
        M.masked_r2("y_true", "y_hat").alias("r2"), M.usable_count("y_true").alias("n_usable")
    )


def series_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("series").agg(M.direction_accuracy("y_true", "y_hat").alias("accuracy"))


def performance_report(predictions: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """One row per key: PnL totals, Sharpe, drawdown, win rate and global fit.

    Row-level aggregates (tickers, R-squared, accuracy) and day-level ones
    (PnL statistics) are two aggregations joined on the key; both sides have one
    row per key.
    """
    daily = daily_pnl(predictions, keys)
    curve = pnl_curve(daily, keys)
    day_stats = curve.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("daily_pnl").alias("total_pnl"),
        F.avg("daily_pnl").alias("mean_daily_pnl"),
        M.sharpe_ratio("daily_pnl").alias("sharpe_ratio"),
        F.min("drawdown").alias("max_drawdown"),
        M.win_rate("daily_pnl").alias("win_rate"),
    )
    row_stats = predictions.groupBy(*keys).agg(
        F.countDistinct("ticker").alias("n_tickers"),
        M.masked_r2("y_true", "y_hat").alias("global_r2_test"),
        M.direction_accuracy("y_true", "y_hat").alias("global_acc_test"),
    )
    return row_stats.join(day_stats, list(keys)).select(*keys, *REPORT_COLUMNS[1:])


def series_report(predictions: DataFrame) -> DataFrame:
    return performance_report(predictions, ("series",))


def ticker_report(predictions: DataFrame) -> DataFrame:
    """Per-ticker report where each prediction row is one day of that ticker.

    The drawdown runs over the ticker's rows in bar_end order; the window is a
    ticker's bars, bounded by its lookback.
    """
    w = Window.partitionBy("series", "ticker").orderBy("bar_end")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    curve = predictions.withColumn("cum_pnl", F.sum("pnl").over(upto))
    curve = curve.withColumn("dd", F.col("cum_pnl") - F.max("cum_pnl").over(upto))
    return curve.groupBy("series", "ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("pnl").alias("total_pnl"),
        F.avg("pnl").alias("mean_daily_pnl"),
        M.sharpe_ratio("pnl").alias("sharpe_ratio"),
        no_negative_zero(F.min("dd")).alias("max_drawdown"),
        M.win_rate("pnl").alias("win_rate"),
        M.masked_r2("y_true", "y_hat").alias("r2_test"),
        M.direction_accuracy("y_true", "y_hat").alias("acc_test"),
    )


def _round_half_even_exact(decimals: int):
    """Python's ``round`` works on the exact binary value of a double and breaks
    ties to even; Spark's ``bround`` rounds the shortest decimal text instead
    (2.675 becomes 2.68 rather than 2.67). Report rows are one per series, so
    this helper runs on a handful of values."""

    @F.pandas_udf(T.DoubleType())
    def rounder(v: pd.Series) -> pd.Series:
        return v.map(lambda x: None if pd.isna(x) else round(float(x), decimals) + 0.0).astype("float64")

    return rounder


def report_format(report: DataFrame) -> DataFrame:
    """Rounded, publishable report: names without '/', no negative zero."""
    cols = []
    for c in report.columns:
        if c in REPORT_DECIMALS:
            cols.append(_round_half_even_exact(REPORT_DECIMALS[c])(F.col(c)).alias(c.replace("/", "_")))
        else:
            cols.append(F.col(c).alias(c.replace("/", "_")))
    return report.select(*cols)


def top_tickers(totals: DataFrame, k: int = 20) -> DataFrame:
    """Best k tickers per series by total PnL, ties by ticker, with a gain flag
    and the ticker's last 12 characters as a short label."""
    w = Window.partitionBy("series").orderBy(F.desc("total_pnl"), F.asc("ticker"))
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "series",
        F.col("rank").cast("int").alias("rank"),
        "ticker",
        F.expr("right(ticker, 12)").alias("label"),
        "total_pnl",
        (F.col("total_pnl") >= 0).alias("gain"),
    )


def fold_fit_metrics(predictions: DataFrame, schedule: DataFrame) -> DataFrame:
    """R-squared and accuracy per refit: on all rows dated before the fit date
    (train) and on the rows dated exactly the fit date (test).

    Daily sufficient statistics are summed with a running window over the
    series' dates, so the expanding training sets are never materialised.
    """
    parts = predictions.groupBy("series", "date").agg(*M.fit_parts("y_true", "y_hat"))
    before = Window.partitionBy("series").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = {c: F.sum(c).over(before) for c in ("n", "s1", "s2", "sse", "hits")}
    cum = parts.select(
        "series",
        "date",
        *[v.alias(f"tr_{c}") for c, v in sums.items()],
        F.min("ymin").over(before).alias("tr_ymin"),
        F.max("ymax").over(before).alias("tr_ymax"),
        *[F.col(c).alias(f"te_{c}") for c in ("n", "s1", "s2", "sse", "hits", "ymin", "ymax")],
    )
    fits = schedule.where("is_fit").select("series", "date")
    joined = cum.join(fits, ["series", "date"])

    def r2(p: str) -> F.Column:
        parts = [F.col(f"{p}_{n}") for n in ("n", "s1", "s2", "sse", "ymin", "ymax")]
        return M.r2_from_sums(*parts)

    return joined.select(
        "series",
        F.col("date").alias("fit_date"),
        r2("tr").alias("r2_train"),
        M.accuracy_from_sums(F.col("tr_n"), F.col("tr_hits")).alias("acc_train"),
        r2("te").alias("r2_test"),
        M.accuracy_from_sums(F.col("te_n"), F.col("te_hits")).alias("acc_test"),
    )


def pnl_attribution(predictions: DataFrame) -> DataFrame:
    """Each ticker's part of the equal-weight PnL of its series and date.

    ``share`` is NULL where the day's PnL is practically zero.
    """
    tickers = predictions.groupBy("series", "date", "ticker").agg(F.sum("pnl").alias("pnl"), F.count("*").alias("n"))
    day = Window.partitionBy("series", "date")
    rows = F.sum("n").over(day)
    parts = tickers.select(
        "series", "date", "ticker", (F.col("pnl") / rows).alias("contribution"), (F.sum("pnl").over(day) / rows).alias("daily_pnl")
    )
    share = F.when(F.abs("daily_pnl") >= 1e-9, F.col("contribution") / F.col("daily_pnl"))
    return parts.withColumn("share", share)


def allocation_days(weights: DataFrame) -> DataFrame:
    """Result of an allocation per series and date, and its sum up to the date."""
    days = weights.groupBy("series", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.abs("weight")).alias("gross"),
        F.sum("pnl").alias("day_pnl"),
        M.win_rate("pnl").alias("win_rate"),
    )
    upto = Window.partitionBy("series").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("cum_pnl", F.sum("day_pnl").over(upto))
