"""Searches and per-contract models against fits on the rows themselves, and runs
that are interrupted."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from evpanel.models.halving import GROUPS
from evpanel.operators import splits
from evpanel.operators.panel import lookback_filter
from evpanel.operators.reports import ticker_report
from evpanel.plans import modeling, runs, tables
from evpanel.schemas import FEATURES
from evpanel.sources.landed import read_landed


def fitted(x: np.ndarray, y: np.ndarray, new: np.ndarray, penalty: float) -> np.ndarray:
    """Output of the penalised regression, where missing values are the mean."""
    mean = np.array([c[~np.isnan(c)].mean() if (~np.isnan(c)).any() else 0.0 for c in x.T])
    deviation = np.array([c[~np.isnan(c)].std() if (~np.isnan(c)).any() else 0.0 for c in x.T])
    used = deviation > 1e-6 * np.abs(mean)
    scaled = lambda rows: np.nan_to_num((rows - mean) / np.where(used, deviation, 1)) * used
    tall = np.vstack([scaled(x), np.sqrt(len(x) * penalty) * np.eye(x.shape[1])])
    b = np.linalg.lstsq(tall, np.concatenate([y - y.mean(), np.zeros(x.shape[1])]), rcond=None)[0]
    return y.mean() + scaled(new) @ b


def test_every_trial_of_the_halving_search(spark, sf001):
    found = modeling.tune_feature_groups(spark, sf001).toPandas()
    rows = splits.holdout_split(tables.pooled(spark, sf001), 0.2).toPandas().sort_values(["ts", "ticker", "bar_end"])
    for series, trials in found.groupby("series"):
        assert trials.groupby("round").size().tolist() == [150, 75, 37, 18]
        own = rows[rows["series"] == series]
        train, held = own[own["role"] == "train"], own[own["role"] == "validate"]
        before = None
        for turn, part in trials.groupby("round"):
            assert set(part["n_rows"]) == {int(np.ceil(len(train) / 2 ** (4 - turn)))}
            assert before is None or before == set(zip(part["groups"], part["penalty"]))
            ranked = sorted(zip(part["mse"].round(6), -part["penalty"], part["groups"]))
            before = {(g, -p) for _, p, g in ranked[: len(part) // 2 if turn < 4 else 1]}
            assert before == set(zip(part.loc[part["kept"], "groups"], part.loc[part["kept"], "penalty"]))
        for trial in trials.sample(6, random_state=1).itertuples():
            names = [n for g in trial.groups.split("+") for n in GROUPS[g]]
            last = train.iloc[len(train) - trial.n_rows :]
            out = fitted(last[names].to_numpy(float), last["label"].to_numpy(), held[names].to_numpy(float), trial.penalty)
            assert np.isclose(((held["label"] - out) ** 2).mean(), trial.mse, rtol=1e-5, atol=1e-9)
    assert sorted(n for g in GROUPS.values() for n in g) == sorted(FEATURES)


def test_tuned_contracts_match_fits_on_earlier_bars(spark, sf0001, scratch):
    report = modeling.tuned_ticker_reports(spark, sf0001, scratch).toPandas().set_index("ticker")
    rows = tables.contract_features(spark, sf0001).toPandas().sort_values(["ticker", "bar_end"])
    predictions = spark.read.parquet(f"{scratch}/predictions").toPandas().sort_values(["ticker", "bar_end"])
    trials = spark.read.parquet(f"{scratch}/trials").toPandas()
    fits = spark.read.parquet(f"{scratch}/fits").toPandas().set_index(["ticker", "bar_end"])
    sizes = rows.groupby("ticker").size()
    assert set(report.index) == set(sizes[sizes > 60].index) and len(report)
    for ticker in report.index[:6]:
        own = rows[rows["ticker"] == ticker]
        x, y = own[FEATURES].to_numpy(float), own["label"].to_numpy()
        cut = int(len(y) * 0.8)
        for trial in trials[trials["ticker"] == ticker].itertuples():
            mae = np.abs(y[cut:] - fitted(x[:cut], y[:cut], x[cut:], trial.penalty)).mean()
            assert np.isclose(trial.mae, mae, rtol=1e-5)
        mine = predictions[predictions["ticker"] == ticker]
        assert len(mine) == len(y) - 60
        for n in {60, 60 + len(mine) // 2, len(y) - 1}:
            out = fitted(x[:n], y[:n], x[: n + 1], report.loc[ticker, "penalty"])
            assert np.isclose(mine["y_hat"].iloc[n - 60], out[n], atol=1e-7)
            usable = y[:n] != 0
            left, whole = y[:n][usable] - out[:n][usable], y[:n][usable]
            r2 = fits.loc[(ticker, mine["bar_end"].iloc[n - 60]), "r2_train"]
            assert np.isclose(r2, 1 - (left**2).sum() / ((whole - whole.mean()) ** 2).sum(), atol=1e-6)
    again = ticker_report(spark.read.parquet(f"{scratch}/predictions")).toPandas().set_index("ticker")
    assert np.allclose(again["total_pnl"].sort_index(), report["total_pnl"].sort_index())
