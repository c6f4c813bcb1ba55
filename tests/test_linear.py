"""Linear walk-forward models against fits on the rows themselves, and the
reports on revised candles, attribution and odd request values."""

from __future__ import annotations

import datetime as dt

import numpy as np
from evpanel.operators.quality import candle_revisions
from evpanel.operators.requests import request_features
from evpanel.plans import modeling, queries, tables
from evpanel.schemas import CANDLE_PAGES
from evpanel.sources.landed import candle_rows


def test_ticker_lines_use_earlier_bars_only(spark, sf0001):
    features = tables.contract_features(spark, sf0001).toPandas().sort_values("bar_end")
    scored = modeling.linear_walk_forward_per_ticker(spark, sf0001).toPandas()
    assert len(scored) == sum(max(len(g) - 60, 0) for _, g in features.groupby("ticker"))
    for row in scored.sample(12, random_state=2).itertuples():
        own = features[features["ticker"] == row.ticker]
        before = own[own["bar_end"] < row.bar_end]
        x, now = before["RET_1"].fillna(0), own[own["bar_end"] == row.bar_end]["RET_1"].fillna(0).iloc[0]
        line = np.polyfit(x, before["label"], 1) if x.nunique() > 1 else [0, before["label"].mean()]
        assert np.isclose(row.y_hat, np.polyval(line, now), atol=1e-8)


def test_comparison_has_every_metric_of_both_sets(spark, sf0001):
    rows = modeling.compare_prediction_sets(spark, sf0001).toPandas()
    assert (rows.groupby("series")["metric"].nunique() == 6).all()
    assert set(rows.columns) == {"series", "metric", "linear", "momentum"}
    own = modeling.linear_walk_forward(spark, sf0001).toPandas()
    both = own.merge(queries.momentum_backtest(spark, sf0001).toPandas(), on=["series", "ticker", "bar_end"], suffixes=("_linear", "_momentum"))
    assert len(both) == len(own)
    found = rows.set_index(["series", "metric"])
    for series, part in both.groupby("series"):
        for model in ("linear", "momentum"):
            days = part.groupby(part["date_linear"])[f"pnl_{model}"].mean()
            curve = days.cumsum()
            y, y_hat = part["y_true_linear"], part[f"y_hat_{model}"]
            usable = y != 0
            expected = {
                "total_pnl": days.sum(),
                "sharpe_ratio": days.mean() / (days.std() + 1e-9) * np.sqrt(252),
                "max_drawdown": (curve - curve.cummax()).min(),
                "win_rate": (days > 0).mean(),
                "r2_test": 1 - ((y - y_hat)[usable] ** 2).sum() / ((y[usable] - y[usable].mean()) ** 2).sum(),
                "acc_test": (np.sign(y_hat) == np.sign(y))[usable].mean(),
            }
            for metric, value in expected.items():
                assert np.isclose(found.loc[(series, metric), model], value, atol=1e-9)


def test_attribution_adds_up_to_the_daily_pnl(spark, sf0001):
    rows = queries.series_pnl_attribution(spark, sf0001).toPandas()
    days = rows.groupby(["series", "date"]).agg({"contribution": "sum", "daily_pnl": "first"})
    assert np.allclose(days["contribution"], days["daily_pnl"])
    expected = queries.daily_pnl(spark, sf0001).toPandas().set_index(["series", "date"])["daily_pnl"]
    assert np.allclose(days["daily_pnl"].sort_index(), expected.sort_index())


def test_revisions_compare_first_and_last_page(spark):
    """Made-up pages: a candle listed three times, once twice on a page."""
    price = lambda mean: dict.fromkeys(("open_dollars", "high_dollars", "low_dollars", "close_dollars"), "0.5") | {"mean_dollars": mean}
    page = lambda n, *candles: (n, "S", dt.datetime(2025, 1, n), 0, 1, [("S-1", list(candles))])
    pages = [
        page(3, (86400, "15.00", price("0.7"))),
        page(1, (86400, "12", price("0.4")), (86400, "12.00", price("0.5")), (172800, "1", None)),
        page(2, (86400, None, None)),
    ]
    rows = candle_revisions(candle_rows(spark.createDataFrame(pages, CANDLE_PAGES))).collect()
    assert [(r.n_pages, r.old_volume, r.new_volume, r.volume_change, r.old_mean, r.new_mean) for r in rows] == [
        (3, 12.0, 15.0, 3.0, 0.5, 0.7)
    ]


def test_odd_request_values_never_fail_the_job(spark):
    values = ["+nan", "-NaN", "inf", "1e999", "abc", "infinity", " 0.5"]
    rows = [(n, "S", None, [("RET_1", v)]) for n, v in enumerate(values)]
    schema = "request_id long, series string, model_alias string, params array<struct<name: string, value: string>>"
    found = request_features(spark.createDataFrame(rows, schema)).orderBy("request_id").collect()
    assert [(r.valid, r.RET_1) for r in found] == [(True, None)] * 4 + [(False, None)] * 2 + [(True, 0.5)]
