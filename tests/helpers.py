"""Builders of small panels and prediction tables for the hand-sized cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from evpanel.schemas import PANEL_COLUMNS

BASE_DAY = dt.date(2025, 1, 1)

PANEL_DDL = (
    "series string, ticker string, ts date, bar_end timestamp, open double, high double, low double, "
    "close double, mean double, volume double, price double, vol_yes double, vol_no double, vol_total double"
)


def panel(spark: SparkSession, ticker: str, prices: list, vol_yes=None, vol_no=None, start: int = 0) -> DataFrame:
    """A daily panel of one ticker: one bar per day at 00:00 UTC."""
    n = len(prices)
    vol_yes = vol_yes if vol_yes is not None else [0.0] * n
    vol_no = vol_no if vol_no is not None else [0.0] * n
    rows = []
    for i, p in enumerate(prices):
        day = BASE_DAY + dt.timedelta(days=start + i)
        price = 0.0 if p is None else float(p)
        vy, vn = float(vol_yes[i]), float(vol_no[i])
        rows.append(
            (ticker.split("-")[0], ticker, day, dt.datetime(day.year, day.month, day.day), price / 100, price / 100,
             price / 100, price / 100, price / 100, vy + vn, price, vy, vn, vy + vn)
        )
    return spark.createDataFrame(rows, PANEL_DDL).select(*PANEL_COLUMNS)


PRED_DDL = "model string, series string, ticker string, bar_end timestamp, date date, y_true double, y_hat double"


def predictions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows of (ticker, day offset, y_true, y_hat)."""
    out = []
    for ticker, d, y, yh in rows:
        day = BASE_DAY + dt.timedelta(days=d)
        out.append(("m", ticker.split("-")[0], ticker, dt.datetime(day.year, day.month, day.day), day, y, yh))
    return spark.createDataFrame(out, PRED_DDL)
