"""Linear models saved and loaded by name and alias, and requests answered with them."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evpanel.models.linear import weighted_sum
from evpanel.schemas import FEATURES

MODELS = "name string, weights array<double>, means array<double>, alias string"


def model_name(series: str | Column) -> Column:
    return F.concat(F.lit("model_"), series)


def save_models(fits: DataFrame, path: str, alias: str) -> None:
    """Save one model per series under ``alias``, replacing those it held before;
    other aliases keep theirs."""
    named = fits.select(model_name("series").alias("name"), "weights", "means")
    named.write.mode("overwrite").parquet(os.path.join(path, f"alias={alias}"))


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """All saved models: name, alias, weights and means."""
    return spark.read.schema(MODELS).parquet(path)


def answer_requests(requests: DataFrame, models: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """One prediction per valid request, by the model of its series and alias.

    A missing feature counts as its mean in training. Without a model the
    prediction is NULL.
    """
    wanted = requests.where("valid").withColumn("name", model_name("series"))
    found = wanted.join(models.withColumnRenamed("alias", "model_alias"), ["name", "model_alias"], "left")
    values = [F.coalesce(F.col(name), F.col("means")[n]) for n, name in enumerate(names)]
    return found.select("request_id", "series", "model_alias", weighted_sum(values).alias("prediction"))
