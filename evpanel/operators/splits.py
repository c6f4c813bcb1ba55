"""Calendars, chronological splits and walk-forward folds.

Everything row-positional is derived from the per-(series, date) calendar, a
table with one row per feature date: windows run over a series' dates (a
bounded number), and row positions inside a date use a window over that one
(series, date). No window spans a whole series' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_TRAIN_ROWS = 20


def trading_calendar(features: DataFrame, min_train: int = 60) -> DataFrame:
    """Sorted feature dates per series: 0-based position, rows that date, rows
    on earlier dates, and whether the series is too short to backtest
    (fewer than ``min_train + 1`` dates)."""
    per_date = features.groupBy("series", F.col("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy("series").orderBy("date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("series")
    return per_date.select(
        "series",
        "date",
        (F.row_number().over(w) - 1).cast("int").alias("i"),
        "n_rows",
        F.coalesce(F.sum("n_rows").over(before), F.lit(0)).cast("long").alias("n_train"),
        (F.count(F.lit(1)).over(whole) < F.lit(min_train + 1)).alias("short"),
    )


def refit_schedule(calendar: DataFrame, min_train: int = 60, refit_freq: int = 1) -> DataFrame:
    """Expanding-window refit dates.

    The first fit is the first date with i >= min_train and at least 20
    earlier rows; later fits fall where (i - min_train) % refit_freq == 0. Each
    date from the first fit on is scored by the latest fit on or before it.
    """
    eligible = (F.col("i") >= min_train) & (F.col("n_train") >= MIN_TRAIN_ROWS)
    whole = Window.partitionBy("series")
    cal = calendar.withColumn("first_i", F.min(F.when(eligible, F.col("i"))).over(whole))
    cal = cal.where(F.col("first_i").isNotNull() & (F.col("i") >= F.col("first_i")))
    is_fit = (F.col("i") == F.col("first_i")) | (((F.col("i") - F.lit(min_train)) % F.lit(refit_freq)) == 0)
    cal = cal.withColumn("is_fit", is_fit)
    upto = Window.partitionBy("series").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return cal.select(
        "series",
        "date",
        "i",
        F.last(F.when(F.col("is_fit"), F.col("date")), ignorenulls=True).over(upto).alias("fit_date"),
        "is_fit",
    )


def fold_assignment(features: DataFrame, schedule: DataFrame) -> DataFrame:
    """Training and test rows of every fold.

    Train: the series' rows dated before the fit date. Test: rows whose date
    maps to the fit date. The fit table has one row per refit, a calendar-sized
    side; the training side is inherently rows x folds, as an expanding window
    with frequent refits is.
    """
    rows = features.select("series", "ticker", "bar_end", "ts")
    fits = schedule.where("is_fit").select("series", F.col("date").alias("fit_date"))
    train = rows.join(fits, (rows.series == fits.series) & (rows.ts < fits.fit_date)).select(
        rows.series, "fit_date", "ticker", "bar_end", "ts", F.lit("train").alias("role")
    )
    mapping = schedule.select("series", F.col("date").alias("ts"), "fit_date")
    test = rows.join(mapping, ["series", "ts"]).select(
        "series", "fit_date", "ticker", "bar_end", "ts", F.lit("test").alias("role")
    )
    return train.unionByName(test)


def row_positions(features: DataFrame) -> DataFrame:
    """Adds pos: the row's 1-based position in its series in (ts, ticker,
    bar_end) order, and n: the series' row count.

    Computed as the number of rows on earlier dates (from the calendar) plus
    the position within the date, so no window spans the whole series.
    """
    per_date = features.groupBy("series", "ts").agg(F.count(F.lit(1)).alias("n_on_date"))
    by_date = Window.partitionBy("series").orderBy("ts")
    offsets = per_date.select(
        "series",
        "ts",
        F.coalesce(F.sum("n_on_date").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "n_before"
        ),
        F.sum("n_on_date").over(Window.partitionBy("series")).alias("n"),
    )
    within = Window.partitionBy("series", "ts").orderBy("ticker", "bar_end")
    ranked = features.withColumn("rn", F.row_number().over(within))
    return ranked.join(offsets, ["series", "ts"]).withColumn("pos", F.col("n_before") + F.col("rn")).drop(
        "rn", "n_before"
    )


def train_count(n: F.Column, val_ratio: float | F.Column) -> F.Column:
    """floor(n * (1 - val_ratio)) in double precision (90 rows at 0.3 give 62)."""
    return F.floor(n.cast("double") * (F.lit(1.0) - F.lit(val_ratio).cast("double")))


def holdout_split(features: DataFrame, val_ratio: float | F.Column = 0.2) -> DataFrame:
    """The first floor(n * (1 - val_ratio)) rows of each series train, the rest
    validate; the cut counts rows, so a date may be split."""
    pos = row_positions(features)
    role = F.when(F.col("pos") <= train_count(F.col("n"), val_ratio), F.lit("train")).otherwise(
        F.lit("validate")
    )
    return pos.withColumn("role", role).drop("pos", "n")


def validation_date(calendar: DataFrame, val_ratio: float = 0.2) -> DataFrame:
    """The calendar date at index floor(n_dates * (1 - val_ratio))."""
    sizes = calendar.groupBy("series").agg(F.count(F.lit(1)).alias("n_dates"))
    marked = sizes.withColumn("j", train_count(F.col("n_dates"), val_ratio).cast("int"))
    return (
        marked.join(calendar.select("series", "i", "date"), "series")
        .where(F.col("i") == F.col("j"))
        .select("series", "n_dates", F.col("date").alias("val_date"))
    )


def evaluation_slice(features: DataFrame) -> DataFrame:
    """Rows of each series' second-latest feature date (not necessarily yesterday)."""
    dates = features.select("series", "ts").distinct()
    w = Window.partitionBy("series").orderBy(F.desc("ts"))
    second = dates.withColumn("r", F.row_number().over(w)).where("r = 2").select("series", "ts")
    return features.join(second, ["series", "ts"], "left_semi").select(*features.columns)
