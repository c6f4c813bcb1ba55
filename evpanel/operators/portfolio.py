"""Cross-sectional portfolio weights from predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evpanel.functions.columns import no_negative_zero
from evpanel.schemas import EPS


def l1_weights(predictions: DataFrame, keys: Sequence[str] = ("series", "date")) -> DataFrame:
    """weight = y_hat / (sum |y_hat| over the group + 1e-9); pnl = weight * y_true.

    The sum of |weight| in a group stays below 1 and an all-zero group gets
    zero weights. The window is one (series, date): at most the series'
    tickers trading that day.
    """
    gross = F.sum(F.abs("y_hat")).over(Window.partitionBy(*keys))
    weighted = predictions.withColumn("weight", no_negative_zero(F.col("y_hat") / (gross + F.lit(EPS))))
    return weighted.withColumn("pnl", no_negative_zero(F.col("weight") * F.col("y_true")))


def allocation(slice_predictions: DataFrame) -> DataFrame:
    """L1 weights over each series' slice rows plus the slice's win rate
    (share of rows with pnl > 0) repeated on each of its rows."""
    weighted = l1_weights(slice_predictions, ("series",))
    win = F.avg((F.col("pnl") > 0).cast("double")).over(Window.partitionBy("series"))
    return weighted.withColumn("win_rate", win).select(
        "series", "ticker", "bar_end", "date", "y_true", "y_hat", "weight", "pnl", "win_rate"
    )
