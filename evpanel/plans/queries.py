"""Jobs over a folder of landed tables, one function per published result.

Each function takes a session and the folder (``root``) holding the landed
tables and returns a DataFrame. Results that are tables of the pipeline
(bars, trades, panel, features) are written below the shared checkpoint
folder and returned as the stored table; where a result carries a guard (no
candles, no usable ticker, no ready run) the guard runs on the stored or
persisted result, so the plan is computed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpanel.models import space
from evpanel.operators import backtest as bt
from evpanel.operators import features as feat
from evpanel.operators import panel as pan
from evpanel.operators import portfolio as port
from evpanel.operators import quality
from evpanel.operators import reports as rep
from evpanel.operators import requests as req
from evpanel.operators import splits
from evpanel.operators.metrics import mae, mse
from evpanel.plans import tables
from evpanel.schemas import BAR_COLUMNS, DEFAULT_LAGS, lag_feature_names
from evpanel.sources import landed
from evpanel.session import scratch_path
from evpanel.sinks.tables import require_stored_rows, write_table
from evpanel.sources.landed import EmptyInputError

# Defaults of the training lookback and of the single-contract request.
AS_OF = dt.date(2026, 6, 30)
WINDOW_DAYS = 365
REQUEST_TICKER = "OLMEX-26JUN30-T5000.0"
MIN_OBS = 30
MIN_TRAIN = 60
REFIT_FREQ = 1
VAL_RATIO = 0.2


# --- sources -------------------------------------------------------------------


def market_listing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (series, ticker) of the landed market listing pages."""
    return landed.market_listing(landed.read_landed(spark, root, "market_pages"))


def candle_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One bar per (ticker, bar_end), latest fetch winning, written as the bars
    table (partitioned by series); fails without candles."""
    stored = write_table(tables.bars(spark, root).select(*BAR_COLUMNS), out or scratch_path(spark, "bars"), ["series"])
    return require_stored_rows(stored, "no candle in the landed pages")


def market_candles(spark: SparkSession, root: str, ticker: str = REQUEST_TICKER) -> DataFrame:
    """Bars of one requested contract; fails naming the ticker when it has none."""
    pages = landed.read_landed(spark, root, "candle_pages")
    stored = write_table(landed.market_candles(pages, ticker).select(*BAR_COLUMNS), scratch_path(spark, "market-candles"))
    return require_stored_rows(stored, f"no candle for ticker {ticker!r}")


def trade_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One typed record per distinct trade, written as the trades table
    (partitioned by series)."""
    return write_table(tables.trades(spark, root), out or scratch_path(spark, "trades"), ["series"])


def trade_landing_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landed trade page: repeated rows, refetched and late trades, missing fields."""
    return quality.trade_landing_quality(landed.read_landed(spark, root, "trade_log"))


def candle_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Old and new volume and mean price of every candle found on several pages."""
    return quality.candle_revisions(landed.candle_rows(landed.read_landed(spark, root, "candle_pages")))


# --- panel ---------------------------------------------------------------------


def daily_side_volume(spark: SparkSession, root: str) -> DataFrame:
    return tables.side_volume(spark, root).select("series", "ticker", "ts", "vol_yes", "vol_no")


def daily_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The pooled panel, written as the panel table partitioned by series."""
    return write_table(tables.panel(spark, root), out or scratch_path(spark, "panel"), ["series"])


def market_panel(spark: SparkSession, root: str) -> DataFrame:
    return tables.contract_panel(spark, root)


def lookback_filter(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, window_days: int = WINDOW_DAYS
) -> DataFrame:
    return pan.lookback_filter(tables.panel(spark, root), as_of, window_days)


def zero_as_missing(spark: SparkSession, root: str) -> DataFrame:
    return pan.zero_as_missing(tables.panel(spark, root))


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    return pan.panel_profile(tables.panel(spark, root))


# --- features --------------------------------------------------------------------


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    return feat.bar_returns(tables.panel(spark, root))


def _feature_subset(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return feat.feature_columns(tables.all_bar_features(spark, root), columns)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, lag_feature_names(DEFAULT_LAGS))


def rolling_momentum(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["RET_MEAN_5", "RET_MEAN_10"])


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["RET_STD_5", "RET_STD_10"])


def rolling_liquidity(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["VOL_MEAN_5", "VOL_MEAN_10"])


def midpoint_distance(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["DIST_50"])


def range_position(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["DIST_MIN_20", "DIST_MAX_20"])


def volume_imbalance(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["VOL_IMBALANCE"])


def next_return(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["label"])


def pooled_features(spark: SparkSession, root: str, min_obs: int = MIN_OBS, out: str | None = None) -> DataFrame:
    """Complete feature rows of tickers with enough history, written as the
    features table (partitioned by series); fails if no ticker remains."""
    stored = write_table(tables.pooled(spark, root, min_obs), out or scratch_path(spark, "features"), ["series"])
    return require_stored_rows(stored, f"no ticker has {min_obs} complete feature rows")


def ticker_features(spark: SparkSession, root: str) -> DataFrame:
    return tables.contract_features(spark, root)


def min_history(spark: SparkSession, root: str, min_obs: int = MIN_OBS) -> DataFrame:
    """Complete rows per ticker and the history flag; fails if no ticker is kept."""
    counts = write_table(feat.min_history(tables.panel(spark, root), min_obs=min_obs), scratch_path(spark, "min-history"))
    if counts.where("kept").isEmpty():
        raise EmptyInputError(f"no ticker has {min_obs} complete feature rows")
    return counts


# --- the last-return rule and its reports ------------------------------------------


def _momentum(spark: SparkSession, root: str) -> DataFrame:
    return bt.momentum_predictions(tables.pooled(spark, root, MIN_OBS))


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    return _momentum(spark, root)


def daily_pnl(spark: SparkSession, root: str) -> DataFrame:
    return rep.daily_pnl(_momentum(spark, root))


def series_pnl_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's part of its series' daily PnL."""
    return rep.pnl_attribution(_momentum(spark, root))


def ticker_pnl(spark: SparkSession, root: str) -> DataFrame:
    return rep.ticker_pnl(_momentum(spark, root))


def pnl_curve(spark: SparkSession, root: str) -> DataFrame:
    curve = rep.pnl_curve(rep.daily_pnl(_momentum(spark, root)))
    return curve.select("series", "date", "daily_pnl", "cum_pnl", "peak", "drawdown")


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    return rep.series_sharpe(rep.daily_pnl(_momentum(spark, root)))


def win_rate(spark: SparkSession, root: str) -> DataFrame:
    return rep.series_win_rate(rep.daily_pnl(_momentum(spark, root)))


def masked_r2(spark: SparkSession, root: str) -> DataFrame:
    return rep.series_r2(_momentum(spark, root))


def direction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return rep.series_accuracy(_momentum(spark, root))


def holdout_loss(spark: SparkSession, root: str, val_ratio: float = VAL_RATIO) -> DataFrame:
    """MSE and MAE of the rule on each series' chronological validation rows."""
    split = splits.holdout_split(tables.pooled(spark, root, MIN_OBS), val_ratio)
    preds = bt.momentum_predictions(split.where(F.col("role") == "validate"))
    return preds.groupBy("series").agg(
        mse("y_true", "y_hat").alias("mse"),
        mae("y_true", "y_hat").alias("mae"),
        F.count(F.lit(1)).alias("n_val"),
    )


def l1_weights(spark: SparkSession, root: str) -> DataFrame:
    weighted = port.l1_weights(_momentum(spark, root))
    return weighted.select("series", "ticker", "bar_end", "date", "y_true", "y_hat", "weight", "pnl")


def series_report(spark: SparkSession, root: str) -> DataFrame:
    return rep.series_report(_momentum(spark, root))


def ticker_report(spark: SparkSession, root: str) -> DataFrame:
    """Report per contract of the rule on per-contract features (rows with RET_1)."""
    feats = tables.contract_features(spark, root).where(F.col("RET_1").isNotNull())
    return rep.ticker_report(bt.momentum_predictions(feats))


def report_format(spark: SparkSession, root: str) -> DataFrame:
    return rep.report_format(series_report(spark, root))


def top_tickers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return rep.top_tickers(rep.ticker_totals(_momentum(spark, root)), k)


def _calendar(spark: SparkSession, root: str, min_train: int = MIN_TRAIN) -> DataFrame:
    return splits.trading_calendar(tables.pooled(spark, root, MIN_OBS), min_train)


def momentum_fold_metrics(
    spark: SparkSession, root: str, min_train: int = MIN_TRAIN, refit_freq: int = REFIT_FREQ
) -> DataFrame:
    schedule = splits.refit_schedule(_calendar(spark, root, min_train), min_train, refit_freq)
    return rep.fold_fit_metrics(_momentum(spark, root), schedule)


def evaluation_slice(spark: SparkSession, root: str) -> DataFrame:
    """Complete feature rows (no history filter) of each series' second-latest date."""
    return splits.evaluation_slice(tables.pooled(spark, root, min_obs=0))


def momentum_allocation(spark: SparkSession, root: str) -> DataFrame:
    preds = bt.momentum_predictions(evaluation_slice(spark, root))
    return port.allocation(preds)


# --- calendars and splits --------------------------------------------------------------


def trading_calendar(spark: SparkSession, root: str, min_train: int = MIN_TRAIN) -> DataFrame:
    """Feature dates per series; fails only if every series is too short."""
    cal = write_table(_calendar(spark, root, min_train), scratch_path(spark, "trading-calendar"))
    if cal.where(~F.col("short")).isEmpty():
        raise EmptyInputError(f"every series has fewer than {min_train + 1} feature dates")
    return cal


def refit_schedule(
    spark: SparkSession, root: str, min_train: int = MIN_TRAIN, refit_freq: int = REFIT_FREQ
) -> DataFrame:
    return splits.refit_schedule(_calendar(spark, root, min_train), min_train, refit_freq)


def fold_assignment(
    spark: SparkSession, root: str, min_train: int = MIN_TRAIN, refit_freq: int = REFIT_FREQ
) -> DataFrame:
    features = write_table(tables.pooled(spark, root, MIN_OBS), scratch_path(spark, "fold-features"))
    schedule = splits.refit_schedule(splits.trading_calendar(features, min_train), min_train, refit_freq)
    return splits.fold_assignment(features, schedule)


def holdout_split(spark: SparkSession, root: str, val_ratio: float = VAL_RATIO) -> DataFrame:
    split = splits.holdout_split(tables.pooled(spark, root, MIN_OBS), val_ratio)
    return split.select("series", "ticker", "bar_end", "ts", "role")


def validation_date(spark: SparkSession, root: str, val_ratio: float = VAL_RATIO) -> DataFrame:
    return splits.validation_date(_calendar(spark, root), val_ratio)


def landing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the candle or the trade feed lacks what the other shows."""
    return quality.landing_gaps(tables.bars(spark, root), tables.trades(spark, root))


# --- requests and runs ------------------------------------------------------------------


def score_request_features(spark: SparkSession, root: str) -> DataFrame:
    return req.request_features(landed.read_landed(spark, root, "score_requests"))


def trial_table(spark: SparkSession, root: str, seed: int = space.DEFAULT_SEED) -> DataFrame:
    return space.trial_table(landed.read_landed(spark, root, "run_configs"), seed)
