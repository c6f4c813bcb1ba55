"""Requested runs, saved models, allocation, tuning and feed gaps, each against
the same result worked out on the rows themselves."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from evpanel.operators import splits
from evpanel.operators.features import pooled_features
from evpanel.operators.panel import lookback_filter
from evpanel.operators.quality import landing_gaps, trade_landing_quality
from evpanel.operators.reports import series_report
from evpanel.plans import modeling, runs, tables
from evpanel.schemas import FEATURES, TRADE_LOG
from evpanel.sources.landed import read_landed


def test_allocation_adds_up(spark, sf0001):
    found = modeling.allocation_backtest(spark, sf0001).toPandas().sort_values(["series", "date"])
    rows = modeling.linear_walk_forward(spark, sf0001).toPandas()
    gross = rows["y_hat"].abs().groupby([rows["series"], rows["date"]]).transform("sum") + 1e-9
    rows["result"] = rows["y_hat"] / gross * rows["y_true"]
    expected = rows.groupby(["series", "date"])["result"].sum()
    assert np.allclose(found["day_pnl"], expected) and (found["gross"] < 1).all()
    assert np.allclose(found["cum_pnl"], expected.groupby("series").cumsum())


def test_tuning_marks_one_penalty_per_series(spark, sf0001):
    found = modeling.tune_linear_model(spark, sf0001).toPandas()
    for _, rows in found.groupby("series"):
        assert len(rows) == 10 and rows["best"].sum() == 1
        good = rows[rows["mse"] <= rows["mse"].min() * 1.000001]
        assert rows.loc[rows["best"], "penalty"].item() == good["penalty"].max()
    split = splits.holdout_split(tables.pooled(spark, sf0001), 0.2).toPandas()
    for row in found.sample(6, random_state=3).itertuples():
        own = split[split["series"] == row.series]
        train, held = own[own["role"] == "train"], own[own["role"] == "validate"]
        x, y = train[FEATURES].to_numpy(float), train["label"].to_numpy()
        used = x.std(axis=0) > 1e-6 * np.abs(x.mean(axis=0))
        scaled = lambda rows, x=x, used=used: (rows - x.mean(axis=0))[:, used] / x.std(axis=0)[used]
        z = scaled(x)
        b = np.linalg.solve(z.T @ z / len(z) + row.penalty * np.eye(z.shape[1]), z.T @ (y - y.mean()) / len(z))
        error = held["label"] - y.mean() - scaled(held[FEATURES].to_numpy(float)) @ b
        assert row.n_val == len(held) and np.isclose(row.mse, (error**2).mean(), rtol=1e-4)


def test_landing_quality_counts_by_hand(spark):
    """Made-up trades on two pages: a row landed twice, a refetched one, a late one
    and one without a price."""
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    row = lambda trade, page, landed, price="0.5": (trade, "S-1", "2025-01-01T12:00:00Z", "yes", "1.00", price, "0.5", page, landed)
    rows = [row("a", 1, at(1, 13)), row("a", 1, at(1, 13)), row("b", 1, at(1, 13), None), row("a", 2, at(2, 6)), row("c", 2, at(2, 13))]
    found = trade_landing_quality(spark.createDataFrame(rows, TRADE_LOG)).orderBy("page_id").collect()
    assert [tuple(r)[3:] for r in found] == [(3, 2, 1, 0, 0, 1), (2, 2, 0, 1, 1, 0)]


def test_gaps_of_either_feed(spark):
    """Made-up bars and trades of one contract: bars end at midnight, one at 05:00."""
    day = lambda d, hour=0: dt.datetime(2025, 1, d, hour)
    bars = spark.createDataFrame(
        [("S-1", day(2), 5.0), ("S-1", day(3), 7.0), ("S-1", day(4), 2.0), ("S-1", day(6, 5), 1.0), ("S-1", day(9), 0.0)],
        "ticker string, bar_end timestamp, volume double",
    )
    trades = spark.createDataFrame(
        [("S-1", day(1, 3), 1.0), ("S-1", day(5, 4), 2.0), ("S-1", day(6, 4), 3.0), ("S-1", day(6, 5), 4.0), ("S-1", day(7), None)],
        "ticker string, created_time timestamp, count_fp double",
    ).selectExpr("*", "to_date(created_time) AS day")
    found = landing_gaps(bars, trades).toPandas().sort_values(["feed", "first_day"])
    d = lambda n: dt.date(2025, 1, n)
    assert found.drop(columns=["series", "ticker"]).values.tolist() == [
        ["candles", d(5), d(7), 3, 6.0],
        ["trades", d(2), d(3), 2, 9.0],
    ]


def test_gaps_agree_with_every_pair_of_bar_and_trade(spark, sf0001):
    bars = tables.bars(spark, sf0001).select("ticker", "bar_end", "volume").toPandas()
    trades = tables.trades(spark, sf0001).select("ticker", "created_time", "day", "count_fp").toPandas()
    pairs = bars.reset_index(names="bar").merge(trades.reset_index(names="trade"), on="ticker")
    length = pd.Timedelta(hours=24)
    inside = pairs[(pairs["created_time"] >= pairs["bar_end"] - length) & (pairs["created_time"] < pairs["bar_end"])]
    left = trades[~trades.index.isin(inside["trade"])]
    empty = bars[(bars["volume"] > 0) & ~bars.index.isin(inside["bar"])]
    found = landing_gaps(tables.bars(spark, sf0001), tables.trades(spark, sf0001)).toPandas()
    sums = found.groupby("feed")[["n_days", "quantity"]].sum()
    assert sums.loc["candles", "n_days"] == len(left[["ticker", "day"]].drop_duplicates())
    assert np.isclose(sums.loc["candles", "quantity"], left["count_fp"].sum())
    assert sums["quantity"].get("trades", 0) == empty["volume"].sum()
