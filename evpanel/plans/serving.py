"""Answering scoring requests with versioned models, and watching what is asked."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpanel.models import linear, versions
from evpanel.operators.drift import feature_drift
from evpanel.operators.requests import request_features
from evpanel.plans import runs, tables
from evpanel.schemas import FEATURES, feature_names
from evpanel.session import scratch_path
from evpanel.sinks.tables import write_table
from evpanel.sources.landed import read_landed

MIN_OBS = 30


def versioned_predictions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Make one model version per ready run, and answer every valid request with
    the version that its alias pointed to when it arrived.

    Versions and alias moves are kept below ``out_dir``. A new version goes to
    staging, and the one before it to production.
    """
    out = out_dir or scratch_path(spark, "model-versions")
    features = runs.ready_run_features(spark, root)
    made = read_landed(spark, root, "run_configs").select(F.col("run_id").alias("version"), F.col("requested_at").alias("made_at"), F.col("series").alias("of"))
    fits = [
        linear.whole_fits(runs.as_series(rows), feature_names(n)).withColumn("names", F.array(*map(F.lit, feature_names(n))))
        for n, rows in features.items()
    ]
    models = runs.union(fits).withColumn("version", F.col("series").cast("long")).drop("series")
    saved = versions.save_versions(models.join(made, "version").withColumnRenamed("of", "series"), os.path.join(out, "versions"))
    moves = versions.move_aliases(versions.newest_in_staging(saved), os.path.join(out, "alias-moves"))
    requests = request_features(read_landed(spark, root, "score_requests"), keep=["received_at"]).where("valid")
    answered = versions.predict(versions.version_at(requests, moves), saved, FEATURES)
    return answered.select("request_id", "series", "model_alias", F.col("version").alias("run_id"), "prediction")


def request_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the features in valid requests differ from the training rows of
    their series."""
    asked = request_features(read_landed(spark, root, "score_requests")).where("valid")
    trained = write_table(tables.pooled(spark, root, MIN_OBS), scratch_path(spark, "features"))
    return feature_drift(asked, trained, FEATURES)
