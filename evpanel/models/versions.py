"""Versions of models, and aliases that point to one of them at a time.

A version is fitted and saved once. What an alias points to is a matter of the
alias log alone: a move adds a row with its time, and a request is answered by
the version that its alias pointed to when the request arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


VERSIONS = "series string, version long, made_at timestamp, names array<string>, weights array<double>, means array<double>"
MOVES = "series string, alias string, version long, moved_at timestamp"


def _add_once(rows: DataFrame, schema: str, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose keys the table at ``path`` doesn't hold yet."""
    spark = rows.sparkSession
    spark.createDataFrame([], schema).write.mode("append").parquet(path)  # there is a table to read
    known = spark.read.schema(schema).parquet(path)
    names = known.columns
    rows.select(*names).join(known.select(*keys), list(keys), "left_anti").select(*names).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def save_versions(models: DataFrame, path: str) -> DataFrame:
    """Save new versions (series, version, made_at, names, weights, means) and
    return all. A version that is saved already stays as it is."""
    return _add_once(models, VERSIONS, path, ("series", "version"))


def move_aliases(moves: DataFrame, path: str) -> DataFrame:
    """Log moves (series, alias, version, moved_at) and return all. A logged move
    isn't logged again."""
    return _add_once(moves, MOVES, path, ("series", "alias", "version", "moved_at"))


def newest_in_staging(versions: DataFrame) -> DataFrame:
    """The moves of a series that tries each new version in staging: there it
    replaces the one before, which goes to production."""
    order = Window.partitionBy("series").orderBy("made_at", "version")
    before = F.lag("version").over(order)
    moves = F.array(
        F.struct(F.lit("staging").alias("alias"), F.col("version").alias("version")),
        F.struct(F.lit("production").alias("alias"), before.alias("version")),
    )
    rows = versions.select("series", F.col("made_at").alias("moved_at"), moves.alias("moves"))
    return rows.select("series", "moved_at", F.inline("moves")).where("version IS NOT NULL")


def version_at(requests: DataFrame, moves: DataFrame, at: str = "received_at") -> DataFrame:
    """Add the version that each request's alias pointed to at its time, null if
    there was none. A move counts from its very instant on; of moves at the same
    instant the one to the highest version holds."""
    order = Window.partitionBy("series", "model_alias").orderBy("moved_at", "version")
    spans = moves.withColumnRenamed("alias", "model_alias").withColumn("until", F.lead("moved_at").over(order))
    inside = (F.col(at) >= F.col("m.moved_at")) & (F.col("m.until").isNull() | (F.col(at) < F.col("m.until")))
    same = (F.col("r.series") == F.col("m.series")) & (F.col("r.model_alias") == F.col("m.model_alias"))
    return requests.alias("r").join(spans.alias("m"), same & inside, "left").select("r.*", "m.version")


def predict(requests: DataFrame, versions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the output of each row's version. A feature that the row lacks counts as
    its mean in training; features that the version doesn't know are ignored."""
    values = F.create_map(*[part for name in features for part in (F.lit(name), F.col(name))])
    found = requests.withColumn("values", values).join(versions.select("series", "version", "names", "weights", "means"), ["series", "version"], "left")

    def term(place: Column) -> Column:
        value = F.coalesce(F.try_element_at("values", F.get("names", place)), F.get("means", place))
        return value * F.get("weights", place + 1)

    places = F.sequence(F.lit(0), F.size("names") - 1)
    total = F.aggregate(places, F.get("weights", F.lit(0)), lambda sum_, place: sum_ + term(place))
    return found.withColumn("prediction", total).drop("values", "names", "weights", "means")
