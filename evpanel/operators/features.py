"""Lagged return, volatility, liquidity and range features per ticker.

All features of a row use only earlier rows of the same ticker; the label is
the next row's return. The computation is three stacked ``select``s of window
functions over one partitioning by (series, ticker) ordered by bar_end, so the
panel is shuffled once and sorted once; a ticker's partition holds its bars,
which the lookback window bounds (one per day), not its trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evpanel.functions.columns import zero_as_null
from evpanel.functions.windows import TICKER_KEYS, full_window, prev_rows, ticker_window, upto_row
from evpanel.schemas import DEFAULT_LAGS, EPS, RANGE_WINDOW, ROLLING_WINDOWS, feature_names

KEY_COLUMNS = ["series", "ticker", "ts", "bar_end"]

Keys = tuple[str, ...]


def _base(panel: DataFrame, keys: Keys = TICKER_KEYS) -> DataFrame:
    """p and v (zero as missing) and the padded price pf (last p up to the row)."""
    extra = [k for k in keys if k not in KEY_COLUMNS]
    return panel.select(
        *extra,
        *KEY_COLUMNS,
        zero_as_null("price").alias("p"),
        zero_as_null("vol_total").alias("v"),
        "vol_yes",
        "vol_no",
    ).withColumn("pf", F.last("p", ignorenulls=True).over(upto_row(keys)))


def bar_returns(panel: DataFrame) -> DataFrame:
    """ret (gaps padded: a gap bar returns 0, the next bar spans the gap) and
    ret_unpadded (NULL when either price is missing), per row."""
    w = ticker_window()
    base = _base(panel)
    return base.select(
        *KEY_COLUMNS,
        (F.col("pf") / F.lag("pf", 1).over(w) - F.lit(1.0)).alias("ret"),
        (F.col("p") / F.lag("p", 1).over(w) - F.lit(1.0)).alias("ret_unpadded"),
    )


def _with_returns(panel: DataFrame, keys: Keys = TICKER_KEYS) -> DataFrame:
    """ret, the previous price and the full 20-bar price range, each window
    evaluated once; the range features are derived from them in plain
    projections."""
    w = ticker_window(keys)
    base = _base(panel, keys)
    frame = prev_rows(RANGE_WINDOW, keys)
    extra = [k for k in keys if k not in KEY_COLUMNS]
    stage = base.select(
        *extra,
        *KEY_COLUMNS,
        "p",
        "v",
        "vol_yes",
        "vol_no",
        (F.col("pf") / F.lag("pf", 1).over(w) - F.lit(1.0)).alias("ret"),
        F.lag("p", 1).over(w).alias("p1"),
        F.count("p").over(frame).alias("n20"),
        F.min("p").over(frame).alias("lo20"),
        F.max("p").over(frame).alias("hi20"),
        F.lag((F.col("vol_yes") - F.col("vol_no")) / (F.col("v") + F.lit(EPS)), 1).over(w).alias("VOL_IMBALANCE"),
    )
    full = F.col("n20") == RANGE_WINDOW
    lo, hi, p1 = F.col("lo20"), F.col("hi20"), F.col("p1")
    return stage.select(
        *extra,
        *KEY_COLUMNS,
        "v",
        "vol_yes",
        "vol_no",
        "ret",
        ((p1 - F.lit(50.0)) / F.lit(50.0)).alias("DIST_50"),
        F.when(full, (p1 - lo) / (hi - lo + F.lit(EPS))).alias("DIST_MIN_20"),
        F.when(full, (hi - p1) / (hi - lo + F.lit(EPS))).alias("DIST_MAX_20"),
        "VOL_IMBALANCE",
    )


def bar_features(panel: DataFrame, n_lags: int = DEFAULT_LAGS, keys: Keys = TICKER_KEYS) -> DataFrame:
    """Key columns, the model features in their fixed order and the label,
    for every bar (warm-up rows included, missing values as NULL).

    ``keys`` partitions the windows; it defaults to (series, ticker) and takes
    an extra leading key when one panel row serves several independent runs.
    """
    w = ticker_window(keys)
    r = _with_returns(panel, keys)
    cols = {}
    for k in range(1, n_lags + 1):
        cols[f"RET_{k}"] = F.lag("ret", k).over(w)
        cols[f"VOL_YES_{k}"] = F.lag("vol_yes", k).over(w)
        cols[f"VOL_NO_{k}"] = F.lag("vol_no", k).over(w)
        cols[f"VOL_TOTAL_{k}"] = F.lag("v", k).over(w)
    for n in ROLLING_WINDOWS:
        cols[f"RET_MEAN_{n}"] = full_window(F.avg, "ret", n, keys)
        cols[f"RET_STD_{n}"] = full_window(F.stddev_samp, "ret", n, keys)
        cols[f"VOL_MEAN_{n}"] = full_window(F.avg, "v", n, keys)
    for name in ("DIST_50", "DIST_MIN_20", "DIST_MAX_20", "VOL_IMBALANCE"):
        cols[name] = F.col(name)
    label = F.coalesce(F.lead("ret", 1).over(w), F.lit(0.0))
    names = feature_names(n_lags)
    extra = [k for k in keys if k not in KEY_COLUMNS]
    return r.select(*extra, *KEY_COLUMNS, *[cols[n].alias(n) for n in names], label.alias("label"))


def complete_rows(features: DataFrame, n_lags: int = DEFAULT_LAGS) -> DataFrame:
    """Rows with every model feature present."""
    return features.dropna(how="any", subset=feature_names(n_lags))


def with_history_count(features: DataFrame, keys: Keys = TICKER_KEYS) -> DataFrame:
    """Adds n_complete: the ticker's number of rows (over the whole ticker)."""
    whole = Window.partitionBy(*keys)
    return features.withColumn("n_complete", F.count(F.lit(1)).over(whole))


def pooled_features(panel: DataFrame, n_lags: int = DEFAULT_LAGS, min_obs: int = 30) -> DataFrame:
    """Complete feature rows of tickers with at least ``min_obs`` of them.

    The history count is a window over the same (series, ticker) partitioning
    as the features, so the filter adds no shuffle.
    """
    complete = complete_rows(bar_features(panel, n_lags), n_lags)
    if min_obs <= 0:
        return complete
    return with_history_count(complete).where(F.col("n_complete") >= min_obs).drop("n_complete")


def ticker_features(panel: DataFrame, n_lags: int = DEFAULT_LAGS) -> DataFrame:
    """Features and label over every bar of a per-contract panel, warm-up rows included."""
    return bar_features(panel, n_lags)


def min_history(panel: DataFrame, n_lags: int = DEFAULT_LAGS, min_obs: int = 30) -> DataFrame:
    """Complete feature rows per ticker, including tickers with none, and
    whether the ticker has enough history for pooled training."""
    names = feature_names(n_lags)
    feats = bar_features(panel, n_lags)
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(n).isNotNull()
    return (
        feats.groupBy("series", "ticker")
        .agg(F.count(F.when(complete, F.lit(1))).alias("n_complete"))
        .withColumn("kept", F.col("n_complete") >= F.lit(min_obs))
    )


def feature_columns(features: DataFrame, columns: list[str]) -> DataFrame:
    """Key columns plus a subset of feature columns; unused windows are pruned."""
    return features.select(*KEY_COLUMNS, *columns)

