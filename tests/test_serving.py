"""Versioned answers, drift and exported reports against plain pandas."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from evpanel.models import versions
from evpanel.operators.drift import feature_drift
from evpanel.operators.requests import request_features
from evpanel.plans import exports, modeling, runs, serving, tables
from evpanel.schemas import FEATURES, feature_names
from evpanel.sources.landed import read_landed

DAY = lambda n: dt.datetime(2025, 1, n)


def test_requests_get_the_version_of_their_time(spark, sf001, scratch):
    found = serving.versioned_predictions(spark, sf001, scratch).toPandas().set_index("request_id")
    again = serving.versioned_predictions(spark, sf001, scratch).toPandas().set_index("request_id")
    assert found.sort_index().equals(again.sort_index())
    saved = spark.read.parquet(f"{scratch}/versions").toPandas()
    assert len(saved) == saved["version"].nunique()
    ready = runs.run_readiness(spark, sf001).where("ready").toPandas()["run_id"]
    assert set(saved["version"]) == set(ready)
    asked = request_features(read_landed(spark, sf001, "score_requests"), keep=["received_at"]).where("valid").toPandas()
    assert set(found.index) == set(asked["request_id"])
    features = {n: rows.toPandas() for n, rows in runs.ready_run_features(spark, sf001).items()}
    for row in asked.itertuples():
        made = saved[(saved["series"] == row.series) & (saved["made_at"] <= row.received_at)].sort_values(["made_at", "version"])
        place = {"staging": -1, "production": -2}.get(row.model_alias)
        expected = made["version"].iloc[place] if place and len(made) >= -place else None
        answer = found.loc[row.request_id]
        assert (np.isnan(answer["run_id"]) and np.isnan(answer["prediction"])) if expected is None else answer["run_id"] == expected
        if expected is not None:
            n, rows = next((n, r[r["run_id"] == expected]) for n, r in features.items() if (r["run_id"] == expected).any())
            model, means = saved[saved["version"] == expected].iloc[0], rows[feature_names(n)].mean()
            given = [getattr(row, c, None) for c in feature_names(n)]
            x = [means.iloc[k] if v is None or np.isnan(v) else v for k, v in enumerate(given)]
            assert np.isclose(answer["prediction"], model["weights"][0] + np.dot(x, model["weights"][1:]), atol=1e-8)
            if np.isnan([np.nan if v is None else v for v in given]).all():
                assert np.isclose(answer["prediction"], rows["label"].mean())
    assert found["run_id"].notna().any()


def test_moving_an_alias_changes_answers_without_a_fit(spark, scratch):
    models = spark.createDataFrame([("S", v, DAY(1), ["a", "old"], [float(v), 1.0, 2.0], [10.0, 100.0]) for v in (1, 2)], versions.VERSIONS)
    saved = versions.save_versions(models, f"{scratch}/versions")
    requests = spark.createDataFrame([(n, "S", alias, DAY(n), a) for n, alias, a in ((1, "live", 5.0), (2, "live", None), (3, "live", 5.0), (4, "other", 5.0))], "id long, series string, model_alias string, received_at timestamp, a double")

    def answers(*moves):
        log = versions.move_aliases(spark.createDataFrame([("S", "live", v, DAY(d)) for v, d in moves], versions.MOVES), f"{scratch}/moves")
        rows = versions.predict(versions.version_at(requests, log), saved, ["a"]).orderBy("id").collect()
        return [r.prediction for r in rows]

    assert answers((1, 2)) == [None, 211.0, 206.0, None]
    assert answers((1, 2), (2, 3)) == [None, 211.0, 207.0, None]
    assert spark.read.parquet(f"{scratch}/moves").count() == 2


def test_drift_is_the_largest_gap_between_the_shares(spark, sf001):
    found = serving.request_drift(spark, sf001).toPandas()
    asked = request_features(read_landed(spark, sf001, "score_requests")).where("valid").toPandas()
    trained = tables.pooled(spark, sf001).toPandas()
    assert len(found) == 50 * asked["series"].nunique()
    for row in found.itertuples():
        every = asked.loc[asked["series"] == row.series, row.feature]
        a, b = np.sort(every.dropna()), np.sort(trained.loc[trained["series"] == row.series, row.feature])
        assert (row.n_requests, row.n_train) == (len(a), len(b)) and np.isclose(row.share_missing, 1 - len(a) / len(every))
        if not len(a) or not len(b):
            assert np.isnan(row.drift)
            continue
        x = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
        assert np.isclose(row.drift, gap)


def test_drift_of_equal_and_of_parted_values(spark):
    rows = lambda *values: spark.createDataFrame([("S", v) for v in values], "series string, x double")
    drift = lambda a, b: feature_drift(a, b, ["x"]).first().drift
    assert drift(rows(1.0, 2.0, 2.0, None), rows(*[1.0, 2.0, 2.0] * 5)) == 0
    assert drift(rows(-1.0, 0.0), rows(0.5, 9.0)) == 1
    assert drift(rows(None), rows(1.0)) is None


def test_exported_reports_name_the_penalty_found(spark, sf0001, scratch):
    documents = {r.series: json.loads(r.document) for r in exports.report_export(spark, sf0001, scratch).collect()}
    best = {r.series: r for r in modeling.tune_linear_model(spark, sf0001).where(F.col("best")).collect()}
    assert documents
    for series, document in documents.items():
        assert document["best_loss"] == round(best[series].mse, 6) and document["best_params"] == {"penalty": best[series].penalty}
        assert {"total_pnl", "sharpe_ratio", "n_days"} <= set(document)
    assert len(FEATURES) == 50
