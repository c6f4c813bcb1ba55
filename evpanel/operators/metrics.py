"""Aggregate expressions for prediction quality and PnL statistics.

Each function returns a Column usable inside ``groupBy(...).agg(...)``, so a
report is one partial + final hash aggregation per grouping.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from evpanel.functions.columns import clean_sign
from evpanel.schemas import EPS, TRADING_DAYS


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def usable_count(y: str | Column) -> Column:
    """Rows with a nonzero target: the only ones R-squared and accuracy use."""
    return F.count(F.when(_c(y) != 0, F.lit(1)))


def r2_from_parts(n: Column, sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; for a constant target 1 if SSE is 0 else 0; NULL below 2 rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def masked_r2(y: str | Column, y_hat: str | Column) -> Column:
    """Coefficient of determination over rows with y != 0.

    SST is ``var_pop * n``; Spark's variance accumulates central moments, so a
    constant target gives exactly 0.
    """
    y, y_hat = _c(y), _c(y_hat)
    usable = y != 0
    n = usable_count(y)
    sse = F.sum(F.when(usable, (y - y_hat) * (y - y_hat)))
    sst = F.var_pop(F.when(usable, y)) * n
    return r2_from_parts(n, sse, sst)


def direction_accuracy(y: str | Column, y_hat: str | Column) -> Column:
    """Share of rows with y != 0 whose predicted sign equals the target's sign;
    a zero prediction is a miss. NULL below 2 usable rows."""
    y, y_hat = _c(y), _c(y_hat)
    hit = (clean_sign(y_hat) == clean_sign(y)).cast("double")
    return F.when(usable_count(y) >= 2, F.avg(F.when(y != 0, hit)))


def sharpe_ratio(pnl: str | Column) -> Column:
    """mean / (sample std + 1e-9) * sqrt(252); NULL for a single value."""
    pnl = _c(pnl)
    return F.avg(pnl) / (F.stddev_samp(pnl) + F.lit(EPS)) * F.lit(math.sqrt(TRADING_DAYS))


def win_rate(pnl: str | Column) -> Column:
    """Share of values strictly above zero."""
    return F.avg((_c(pnl) > 0).cast("double"))


def mse(y: str | Column, y_hat: str | Column) -> Column:
    e = _c(y) - _c(y_hat)
    return F.avg(e * e)


def mae(y: str | Column, y_hat: str | Column) -> Column:
    return F.avg(F.abs(_c(y) - _c(y_hat)))


def fit_parts(y: str | Column, y_hat: str | Column, prefix: str = "") -> list[Column]:
    """Additive sufficient statistics of R-squared and accuracy over usable rows.

    Summing these over any set of groups and passing them to
    ``r2_from_sums``/``accuracy_from_sums`` gives the metric of the union,
    which lets expanding windows reuse daily totals instead of re-reading rows.
    """
    y, y_hat = _c(y), _c(y_hat)
    u = y != 0
    return [
        F.count(F.when(u, F.lit(1))).alias(f"{prefix}n"),
        F.sum(F.when(u, y)).alias(f"{prefix}s1"),
        F.sum(F.when(u, y * y)).alias(f"{prefix}s2"),
        F.sum(F.when(u, (y - y_hat) * (y - y_hat))).alias(f"{prefix}sse"),
        F.sum(F.when(u, (clean_sign(y_hat) == clean_sign(y)).cast("double"))).alias(f"{prefix}hits"),
        F.min(F.when(u, y)).alias(f"{prefix}ymin"),
        F.max(F.when(u, y)).alias(f"{prefix}ymax"),
    ]


def r2_from_sums(n: Column, s1: Column, s2: Column, sse: Column, ymin: Column, ymax: Column) -> Column:
    sst = F.when(ymin == ymax, F.lit(0.0)).otherwise(s2 - s1 * s1 / n)
    return r2_from_parts(F.coalesce(n, F.lit(0)), sse, sst)


def accuracy_from_sums(n: Column, hits: Column) -> Column:
    return F.when(F.coalesce(n, F.lit(0)) >= 2, hits / n)
