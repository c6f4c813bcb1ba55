"""Column lists and explicit schemas shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# Windows of the rolling return and volume features, and of the price range.
ROLLING_WINDOWS = (5, 10)
RANGE_WINDOW = 20
DEFAULT_LAGS = 10
EPS = 1e-9
TRADING_DAYS = 252

PANEL_VALUE_COLUMNS = ["open", "high", "low", "close", "mean", "volume", "price"]


def lag_feature_names(n_lags: int = DEFAULT_LAGS) -> list[str]:
    """RET_k, VOL_YES_k, VOL_NO_k, VOL_TOTAL_k for k = 1..n_lags, in model order."""
    names: list[str] = []
    for k in range(1, n_lags + 1):
        names += [f"RET_{k}", f"VOL_YES_{k}", f"VOL_NO_{k}", f"VOL_TOTAL_{k}"]
    return names


def window_feature_names() -> list[str]:
    names: list[str] = []
    for w in ROLLING_WINDOWS:
        names += [f"RET_MEAN_{w}", f"RET_STD_{w}", f"VOL_MEAN_{w}"]
    return names


PRICE_FEATURE_NAMES = ["DIST_50", "DIST_MIN_20", "DIST_MAX_20", "VOL_IMBALANCE"]


def feature_names(n_lags: int = DEFAULT_LAGS) -> list[str]:
    """The model's input columns in their fixed order (50 for ten lags)."""
    return lag_feature_names(n_lags) + window_feature_names() + PRICE_FEATURE_NAMES


FEATURES = feature_names()

# Search space of the boosted-tree regressor, in the order parameters are reported.
PARAM_NAMES = [
    "boosting_type",
    "num_leaves",
    "max_depth",
    "learning_rate",
    "n_estimators",
    "min_child_samples",
    "subsample",
    "colsample_bytree",
    "reg_alpha",
    "reg_lambda",
]

PARAM_TYPES = {
    "boosting_type": T.StringType(),
    "num_leaves": T.IntegerType(),
    "max_depth": T.IntegerType(),
    "learning_rate": T.DoubleType(),
    "n_estimators": T.IntegerType(),
    "min_child_samples": T.IntegerType(),
    "subsample": T.DoubleType(),
    "colsample_bytree": T.DoubleType(),
    "reg_alpha": T.DoubleType(),
    "reg_lambda": T.DoubleType(),
}

PARAMS_DDL = ", ".join(
    f"{n} {'string' if n == 'boosting_type' else ('int' if isinstance(t, T.IntegerType) else 'double')}"
    for n, t in PARAM_TYPES.items()
)

# --- landed page tables -------------------------------------------------------

PRICE_STRUCT = T.StructType(
    [
        T.StructField("open_dollars", T.StringType()),
        T.StructField("high_dollars", T.StringType()),
        T.StructField("low_dollars", T.StringType()),
        T.StructField("close_dollars", T.StringType()),
        T.StructField("mean_dollars", T.StringType()),
    ]
)

CANDLE_STRUCT = T.StructType(
    [
        T.StructField("end_period_ts", T.LongType()),
        T.StructField("volume", T.StringType()),
        T.StructField("price", PRICE_STRUCT),
    ]
)

CANDLE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField(
            "markets",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("market_ticker", T.StringType()),
                        T.StructField("candlesticks", T.ArrayType(CANDLE_STRUCT)),
                    ]
                )
            ),
        ),
    ]
)

MARKET_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("next_cursor", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "markets",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("ticker", T.StringType()),
                        T.StructField("status", T.StringType()),
                        T.StructField("open_time", T.StringType()),
                        T.StructField("close_time", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

TRADE_LOG = T.StructType(
    [
        T.StructField("trade_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("created_time", T.StringType()),
        T.StructField("taker_side", T.StringType()),
        T.StructField("count_fp", T.StringType()),
        T.StructField("yes_price_dollars", T.StringType()),
        T.StructField("no_price_dollars", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("series", T.StringType()),
        T.StructField("model_alias", T.StringType()),
        T.StructField(
            "params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
    ]
)

RUN_CONFIGS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("window_days", T.IntegerType()),
        T.StructField("n_lags", T.IntegerType()),
        T.StructField("n_trials", T.IntegerType()),
        T.StructField("val_ratio", T.DoubleType()),
        T.StructField("min_train", T.IntegerType()),
        T.StructField("refit_freq", T.IntegerType()),
        T.StructField("output_dir", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

LANDED_SCHEMAS = {
    "candle_pages": CANDLE_PAGES,
    "market_pages": MARKET_PAGES,
    "trade_log": TRADE_LOG,
    "score_requests": SCORE_REQUESTS,
    "run_configs": RUN_CONFIGS,
}

BAR_COLUMNS = [
    "series", "ticker", "bar_end", "ts", "open", "high", "low", "close", "mean", "volume", "price",
]

PANEL_COLUMNS = [
    "series", "ticker", "ts", "bar_end", "open", "high", "low", "close", "mean", "volume",
    "price", "vol_yes", "vol_no", "vol_total",
]

PREDICTION_COLUMNS = [
    "model", "series", "ticker", "bar_end", "date", "y_true", "y_hat", "signal", "pnl",
]
