"""Hand-sized cases: each pins one rule of the panel, features, splits or metrics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from evpanel.functions.windows import full_window
from evpanel.operators import backtest as bt
from evpanel.operators import features as feat
from evpanel.operators import metrics as M
from evpanel.operators import panel as pan
from evpanel.operators import portfolio as port
from evpanel.operators import reports as rep
from evpanel.operators import splits
from evpanel.schemas import CANDLE_PAGES, FEATURES
from evpanel.sources import landed
from helpers import BASE_DAY, panel, predictions

TRADE_DDL = (
    "trade_id string, series string, ticker string, created_time timestamp, day date, taker_side string, "
    "count_fp double, yes_price_dollars double, no_price_dollars double, first_fetched_at timestamp"
)


def _rows(df, order="bar_end"):
    return [r.asDict() for r in df.orderBy(order).collect()]


def test_candle_without_price_is_dropped_and_empty_price_kept(spark):
    full = {"open_dollars": "0.50", "high_dollars": "0.55", "low_dollars": "0.45", "close_dollars": "0.52",
            "mean_dollars": "0.5100"}
    empty = {k: None for k in full}
    candles = [(1735776000, "10", full), (1735862400, "12.00", empty), (1735948800, None, None)]
    pages = spark.createDataFrame(
        [(1, "AAA", dt.datetime(2025, 2, 1), 0, 1, [("AAA-1", candles)])], CANDLE_PAGES
    )
    bars = _rows(landed.candle_bars(pages))
    assert len(bars) == 2
    assert bars[0]["price"] == pytest.approx(51.0) and bars[0]["volume"] == 10.0
    assert bars[1]["price"] is None and bars[1]["open"] is None and bars[1]["volume"] == 12.0


def test_latest_fetch_wins_then_larger_page(spark):
    p1 = {"open_dollars": "0.1", "high_dollars": "0.1", "low_dollars": "0.1", "close_dollars": "0.1",
          "mean_dollars": "0.1000"}
    p2 = dict(p1, mean_dollars="0.2000")
    p3 = dict(p1, mean_dollars="0.3000")
    ts = 1735776000
    pages = spark.createDataFrame(
        [
            (1, "AAA", dt.datetime(2025, 2, 1), 0, 1, [("AAA-1", [(ts, "1", p1)])]),
            (3, "AAA", dt.datetime(2025, 2, 2), 0, 1, [("AAA-1", [(ts, "1", p2)])]),
            (2, "AAA", dt.datetime(2025, 2, 2), 0, 1, [("AAA-1", [(ts, "1", p3)])]),
        ],
        CANDLE_PAGES,
    )
    assert [r["mean"] for r in _rows(landed.candle_bars(pages))] == [0.2]


def _trades(spark, rows):
    out = []
    for i, (side, count, yes) in enumerate(rows):
        out.append((f"t{i}", "AAA", "AAA-1", dt.datetime(2025, 1, 1, 12), BASE_DAY, side, count, yes,
                    None if yes is None else 1 - yes, None))
    return spark.createDataFrame(out, TRADE_DDL)


def test_side_volume_and_imbalance(spark):
    trades = _trades(spark, [("yes", 10.0, 0.60), ("no", 5.0, 0.60), ("other", 3.0, 0.5)])
    vol = pan.daily_side_volume(trades).collect()
    assert len(vol) == 1
    assert vol[0]["vol_yes"] == pytest.approx(6.0) and vol[0]["vol_no"] == pytest.approx(2.0)
    p = panel(spark, "AAA-1", [50, 51], vol_yes=[6.0, 0.0], vol_no=[2.0, 0.0])
    last = _rows(feat.bar_features(p))[-1]
    assert last["VOL_IMBALANCE"] == pytest.approx(0.5, rel=1e-6)


def test_null_count_or_price_adds_nothing(spark):
    trades = _trades(spark, [("yes", None, 0.5), ("no", 2.0, None), ("no", 1.0, 0.25)])
    vol = pan.daily_side_volume(trades).collect()[0]
    assert vol["vol_yes"] == 0.0 and vol["vol_no"] == pytest.approx(0.75)


def test_day_and_exact_alignment(spark):
    bars = spark.createDataFrame(
        [("AAA", "AAA-1", dt.datetime(2025, 1, 1, 5), BASE_DAY, 0.5, 0.5, 0.5, 0.5, 0.5, 1.0, 50.0)],
        "series string, ticker string, bar_end timestamp, ts date, open double, high double, low double, "
        "close double, mean double, volume double, price double",
    )
    vol = spark.createDataFrame([("AAA", "AAA-1", BASE_DAY, 3.0, 1.0)], "series string, ticker string, ts date, vol_yes double, vol_no double")
    day = pan.market_panel(bars, vol, align="day").collect()[0]
    exact = pan.market_panel(bars, vol, align="exact").collect()[0]
    pooled = pan.daily_panel(bars, vol).collect()[0]
    assert day["vol_total"] == 4.0 and pooled["vol_total"] == 4.0
    assert exact["vol_total"] == 0.0


def test_returns_padded_and_unpadded(spark):
    p = panel(spark, "AAA-1", [0, 50, 0, 55, 44, 0])
    rows = _rows(feat.bar_returns(p))
    padded = [r["ret"] for r in rows]
    unpadded = [r["ret_unpadded"] for r in rows]
    assert padded[:2] == [None, None]
    assert padded[2:] == pytest.approx([0.0, 0.1, -0.2, 0.0])
    assert unpadded[:4] == [None, None, None, None] and unpadded[5] is None
    assert unpadded[4] == pytest.approx(-0.2)


def test_label_is_next_return_with_zero_fill(spark):
    p = panel(spark, "AAA-1", [0, 50, 0, 55, 44, 0])
    labels = [r["label"] for r in _rows(feat.bar_features(p))]
    assert labels == pytest.approx([0.0, 0.0, 0.1, -0.2, 0.0, 0.0])


def test_full_window_needs_every_value(spark):
    df = spark.createDataFrame(
        [("S", "S-1", i, v) for i, v in enumerate([1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0])],
        "series string, ticker string, bar_end int, x double",
    )
    out = df.select("bar_end", full_window(F.avg, "x", 3).alias("m")).orderBy("bar_end").collect()
    assert [r["m"] for r in out] == [None] * 6 + [5.0]


def test_flat_range_gives_zero_distances(spark):
    last = _rows(feat.bar_features(panel(spark, "AAA-1", [40] * 21)))[-1]
    assert last["DIST_MIN_20"] == 0.0 and last["DIST_MAX_20"] == 0.0
    assert last["DIST_50"] == pytest.approx(-0.2)


def test_history_minimum_counts_complete_rows(spark):
    p = panel(spark, "AAA-1", [50 + (i % 3) for i in range(25)], vol_yes=[1.0] * 25, vol_no=[1.0] * 25)
    assert feat.pooled_features(p, min_obs=5).count() == 5
    assert feat.pooled_features(p, min_obs=6).count() == 0


def test_holdout_cut_uses_double_floor(spark):
    rows = [("S", f"S-{i % 3}", BASE_DAY + dt.timedelta(days=i // 3), dt.datetime(2025, 1, 1) + dt.timedelta(days=i // 3))
            for i in range(90)]
    df = spark.createDataFrame(rows, "series string, ticker string, ts date, bar_end timestamp")
    roles = splits.holdout_split(df, 0.3).groupBy("role").count().collect()
    assert {r["role"]: r["count"] for r in roles} == {"train": 62, "validate": 28}


def test_refit_schedule_first_fit_and_frequency(spark):
    rows = []
    for d in range(12):
        for t in range(6):
            day = BASE_DAY + dt.timedelta(days=d)
            rows.append(("S", f"S-{t}", day))
    feats = spark.createDataFrame(rows, "series string, ticker string, ts date")
    cal = splits.trading_calendar(feats, min_train=2)
    sched = _rows(splits.refit_schedule(cal, min_train=2, refit_freq=3), "date")
    assert [r["i"] for r in sched] == list(range(4, 12))
    assert [r["i"] for r in sched if r["is_fit"]] == [4, 5, 8, 11]
    fit_of = {r["i"]: (r["fit_date"] - BASE_DAY).days for r in sched}
    assert fit_of == {4: 4, 5: 5, 6: 5, 7: 5, 8: 8, 9: 8, 10: 8, 11: 11}


def test_pnl_curve_sharpe_and_win_rate(spark):
    preds = predictions(spark, [("S-1", d, y, 1.0) for d, y in enumerate([-0.10, 0.05, 0.0, -0.02, 0.12])])
    preds = bt.sign_pnl(preds)
    report = rep.series_report(preds).collect()[0]
    assert report["total_pnl"] == pytest.approx(0.05)
    assert report["max_drawdown"] == pytest.approx(-0.02)
    assert report["sharpe_ratio"] == pytest.approx(1.939, abs=5e-4)
    assert report["win_rate"] == pytest.approx(0.4)
    curve = _rows(rep.pnl_curve(rep.daily_pnl(preds)), "date")
    assert curve[0]["peak"] == pytest.approx(-0.10)
    assert all(r["drawdown"] <= 0 for r in curve)


def test_fit_metrics_hand_values(spark):
    preds = predictions(spark, [("S-1", i, y, yh) for i, (y, yh) in enumerate(
        [(0.1, 0.05), (-0.2, 0.1), (0.0, 0.2), (0.3, 0.0)])])
    row = preds.groupBy().agg(
        M.masked_r2("y_true", "y_hat").alias("r2"),
        M.direction_accuracy("y_true", "y_hat").alias("acc"),
        M.mse("y_true", "y_hat").alias("mse"),
        M.mae("y_true", "y_hat").alias("mae"),
    ).collect()[0]
    assert row["r2"] == pytest.approx(-0.4408, abs=5e-5)
    assert row["acc"] == pytest.approx(1 / 3)
    assert row["mse"] == pytest.approx(0.055625)
    assert row["mae"] == pytest.approx(0.2125)


def test_constant_target_r2(spark):
    exact = predictions(spark, [("S-1", i, 0.1, 0.1) for i in range(3)])
    off = predictions(spark, [("S-1", i, 0.1, 0.2) for i in range(3)])
    one = predictions(spark, [("S-1", 0, 0.1, 0.2)])
    def r2(df):
        return df.groupBy().agg(M.masked_r2("y_true", "y_hat").alias("r")).collect()[0]["r"]

    assert r2(exact) == 1.0 and r2(off) == 0.0 and r2(one) is None


def test_l1_weights(spark):
    preds = predictions(spark, [("S-1", 0, 0.01, 0.2), ("S-2", 0, 0.01, -0.1), ("S-3", 0, 0.01, 0.1),
                                ("S-1", 1, 0.01, 0.0), ("S-2", 1, 0.01, 0.0)])
    w = {(r["ticker"], r["date"]): r["weight"] for r in port.l1_weights(preds).collect()}
    d0, d1 = BASE_DAY, BASE_DAY + dt.timedelta(days=1)
    assert w[("S-1", d0)] == pytest.approx(0.5, rel=1e-6)
    assert w[("S-2", d0)] == pytest.approx(-0.25, rel=1e-6)
    assert w[("S-3", d0)] == pytest.approx(0.25, rel=1e-6)
    assert w[("S-1", d1)] == 0.0 and w[("S-2", d1)] == 0.0
    assert sum(abs(v) for (t, d), v in w.items() if d == d0) < 1


def test_evaluation_slice_is_second_latest_date(spark):
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 9)]
    df = spark.createDataFrame([("S", "S-1", d) for d in days] + [("S", "S-2", days[1])], "series string, ticker string, ts date")
    out = splits.evaluation_slice(df).collect()
    assert sorted(r["ticker"] for r in out) == ["S-1", "S-2"]
    assert {r["ts"] for r in out} == {dt.date(2025, 1, 2)}


def test_report_rounding_is_half_even_on_the_exact_value(spark):
    # 0.00015 lies below its decimal tie and 0.0025 above it, so rounding the
    # exact binary value differs from rounding the shortest decimal text.
    df = spark.createDataFrame(
        [("S", 0.00015, 0.0025, -0.00001, None, 0.0625)],
        "series string, total_pnl double, win_rate double, max_drawdown double, sharpe_ratio double, "
        "global_acc_test double",
    )
    row = rep.report_format(df).collect()[0]
    assert row["total_pnl"] == 0.0001 == round(0.00015, 4)
    assert row["win_rate"] == 0.003 == round(0.0025, 3)
    assert row["global_acc_test"] == 0.062
    assert math.copysign(1.0, row["max_drawdown"]) == 1.0 and row["max_drawdown"] == 0.0
    assert row["sharpe_ratio"] is None


# The one published feature row: its returns invert to these cent prices,
# after a 20-bar high of 85.47 and eight filler bars.
GOLDEN_PRICES = [85.47] + [80.0] * 8 + [80.68, 79.20, 78.71, 79.64, 78.94, 76.52, 76.83, 76.54, 73.23, 71.50, 70.33] + [70.0]
GOLDEN = {
    "RET_1": -0.016363636363636358,
    "RET_MEAN_5": -0.016591306957682607,
    "RET_STD_5": 0.018373453107748947,
    "RET_MEAN_10": -0.013511770105512733,
    "RET_STD_10": 0.0164399943474164,
    "DIST_50": 0.40659999999999996,
    "DIST_MIN_20": 0.0,
    "DIST_MAX_20": 0.9999999999339498,
}


def test_golden_feature_vector(spark):
    p = panel(spark, "GOLD-1", GOLDEN_PRICES)
    last = _rows(feat.ticker_features(p))[-1]
    for name, value in GOLDEN.items():
        assert last[name] == pytest.approx(value, abs=1e-12), name
    for k in range(1, 11):
        assert last[f"VOL_YES_{k}"] == 0.0 and last[f"VOL_NO_{k}"] == 0.0 and last[f"VOL_TOTAL_{k}"] is None
    assert last["VOL_MEAN_5"] is None and last["VOL_IMBALANCE"] is None
    assert feat.pooled_features(p, min_obs=0).count() == 0
    assert len(FEATURES) == 50
