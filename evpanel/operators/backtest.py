"""Signals and PnL of a prediction table, and the last-return rule.

A prediction row is (model, series, ticker, bar_end, date, y_true, y_hat); its
signal is the sign of y_hat and its PnL the signed next-day return. There are
no costs, orders or positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpanel.functions.columns import clean_sign, no_negative_zero
from evpanel.schemas import PREDICTION_COLUMNS


def sign_pnl(predictions: DataFrame) -> DataFrame:
    """Adds signal = sign(y_hat) in {-1, 0, 1} and pnl = signal * y_true."""
    return predictions.withColumn("signal", clean_sign("y_hat")).withColumn(
        "pnl", no_negative_zero(F.col("signal") * F.col("y_true"))
    )


def momentum_predictions(features: DataFrame, model: str = "momentum") -> DataFrame:
    """The last-return rule: predict the next return with the previous one (RET_1)."""
    preds = features.select(
        F.lit(model).alias("model"),
        "series",
        "ticker",
        "bar_end",
        F.col("ts").alias("date"),
        F.col("label").alias("y_true"),
        F.col("RET_1").alias("y_hat"),
    )
    return sign_pnl(preds).select(*PREDICTION_COLUMNS)
