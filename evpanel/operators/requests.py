"""Scoring requests: name/value query parameters into the ordered features.

Each request row carries its parameters as an array of (name, value) texts.
The features are picked with higher-order array functions on the row itself,
so parsing needs no explode and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpanel.schemas import FEATURES

# A decimal number with optional sign, fraction and exponent, or nan/inf, with
# surrounding white space allowed; anything else ('', 'abc', '1,5') is invalid.
NUMBER_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf))\s*$"

DEFAULT_ALIAS = "production"


def last_value(name: str) -> Column:
    """The value of the last parameter called exactly ``name`` (case matters)."""
    matches = F.filter("params", lambda p: p["name"] == F.lit(name))
    return F.when(F.size(matches) > 0, F.element_at(matches, -1)["value"])


def parse_value(text: Column) -> Column:
    """Valid text as a double; NaN, in any spelling, and infinities become NULL
    (missing)."""
    d = F.trim(text).try_cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def request_features(requests: DataFrame, names: list[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """One row per request: validity and the parsed features in model order, and
    the request's own columns named in ``keep``.

    Only the known feature names count; when a name is sent twice the last
    value counts. The request is valid when every counted value reads as a
    number; otherwise all its features are NULL.
    """
    texts = requests.select(
        "request_id",
        "series",
        F.coalesce(F.col("model_alias"), F.lit(DEFAULT_ALIAS)).alias("model_alias"),
        *keep,
        *[last_value(n).alias(f"_t_{n}") for n in names],
    )
    valid = F.lit(True)
    for n in names:
        t = F.col(f"_t_{n}")
        valid = valid & (t.isNull() | t.rlike(NUMBER_PATTERN))
    with_valid = texts.withColumn("valid", valid)
    return with_valid.select(
        "request_id",
        "series",
        "model_alias",
        "valid",
        *keep,
        *[F.when(F.col("valid"), parse_value(F.col(f"_t_{n}"))).alias(n) for n in names],
    )
