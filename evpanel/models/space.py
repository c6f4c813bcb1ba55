"""The boosted-tree search space and seeded, partition-independent draws.

A draw for (seed, key, trial, parameter) is a hash of those values mapped to
[0, 1), so the same trial gets the same parameters on any cluster layout and
any number of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpanel.schemas import PARAM_NAMES

# Ranges of the search space (bounds inclusive); "log" ranges are drawn
# uniformly in log space.
SPACE = {
    "boosting_type": ("choice", ["gbdt", "dart"]),
    "num_leaves": ("int", 16, 256),
    "max_depth": ("int", 3, 12),
    "learning_rate": ("log", 0.001, 0.3),
    "n_estimators": ("int", 50, 500),
    "min_child_samples": ("int", 5, 100),
    "subsample": ("float", 0.4, 1.0),
    "colsample_bytree": ("float", 0.4, 1.0),
    "reg_alpha": ("log", 1e-8, 10.0),
    "reg_lambda": ("log", 1e-8, 10.0),
}

DEFAULT_SEED = 42
MANTISSA = float(2**53)


def uniform(seed: int, parts: Sequence[Column | str], name: str) -> Column:
    """A deterministic uniform in [0, 1) from the hash of seed, parts and name."""
    cols = [F.lit(int(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts], F.lit(name)]
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(MANTISSA)


def value_from_uniform(name: str, u: Column) -> Column:
    """Map a uniform draw to the parameter's range."""
    kind, *spec = SPACE[name]
    if kind == "choice":
        options = spec[0]
        idx = F.least(F.floor(u * F.lit(len(options))), F.lit(len(options) - 1)).cast("int")
        return F.element_at(F.array(*[F.lit(o) for o in options]), idx + 1)
    lo, hi = spec
    if kind == "int":
        v = F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))
        return F.least(F.greatest(v, F.lit(lo)), F.lit(hi)).cast("int")
    if kind == "float":
        v = F.lit(float(lo)) + u * F.lit(float(hi - lo))
    else:
        v = F.exp(F.lit(math.log(lo)) + u * F.lit(math.log(hi) - math.log(lo)))
    return F.least(F.greatest(v, F.lit(float(lo))), F.lit(float(hi)))


def draw_params(rows: DataFrame, parts: Sequence[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds the ten parameters to every row, drawn from the hash of ``parts``."""
    return rows.select(
        "*", *[value_from_uniform(n, uniform(seed, parts, n)).alias(n) for n in PARAM_NAMES]
    )


def trial_table(run_configs: DataFrame, seed: int = DEFAULT_SEED, default_trials: int = 50) -> DataFrame:
    """One row per (run_id, trial) for trials 0..n_trials-1 of each run.

    A NULL trial count takes the default of 50; a run with n_trials <= 0 gives
    no rows.
    """
    n = F.coalesce(F.col("n_trials"), F.lit(default_trials))
    runs = run_configs.where(n > 0).select(
        "run_id", F.explode(F.sequence(F.lit(0), n - 1)).alias("trial")
    )
    drawn = draw_params(runs.withColumn("trial", F.col("trial").cast("int")), ["run_id", "trial"], seed)
    return drawn.select("run_id", "trial", *PARAM_NAMES)
