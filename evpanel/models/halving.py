"""Search for the kinds of features and the penalty that predict a series best.

Many candidates are tried on few rows and few of them on all: every round doubles
the training rows, which end at the same date, and keeps the better half. A
linear model and its error follow from sums of products alone. So the rows are
read once, summed up per round in which they first take part, and every
candidate works on its own columns of these sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpanel.models.linear import daily_sums, solve
from evpanel.operators.splits import row_positions, train_count
from evpanel.schemas import FEATURES, PRICE_FEATURE_NAMES, window_feature_names

ROUNDS = 4
VALIDATE = 0

GROUPS = {
    "returns": [n for n in FEATURES if n.startswith("RET_") and n[4:].isdigit()],
    "volumes": [n for n in FEATURES if n.startswith(("VOL_YES_", "VOL_NO_", "VOL_TOTAL_"))],
    "rolling": window_feature_names(),
    "position": PRICE_FEATURE_NAMES,
}

TRIALS = "series string, round int, groups string, penalty double, n_rows long, mse double, kept boolean"


def squared_error(sums: np.ndarray, weights: np.ndarray) -> float:
    """Mean squared error of a model on rows that are known by their sums."""
    off = np.append(weights, -1.0)
    return float(off @ sums @ off / sums[0, 0])


def halve(sums: Sequence[np.ndarray], penalties: Sequence[float], groups: dict[str, list[str]], names: Sequence[str]) -> Iterator[dict]:
    """Every trial of one series. ``sums`` holds those of the validation rows, and
    then of the rows that each round adds.

    Better means a smaller error at 6 decimals, then a larger penalty, then
    groups that come first in the alphabet.
    """
    sets = ["+".join(c) for size in range(1, len(groups) + 1) for c in combinations(groups, size)]
    places = {s: [0, *(names.index(n) + 1 for g in s.split("+") for n in groups[g]), len(names) + 1] for s in sets}
    left = [(s, penalty) for s in sets for penalty in penalties]
    train = np.zeros_like(sums[VALIDATE])
    for turn in range(1, len(sums)):
        train = train + sums[turn]
        if not train[0, 0] or not sums[VALIDATE][0, 0]:
            continue
        ranked = []
        for which, penalty in left:
            own = np.ix_(places[which], places[which])
            mse = squared_error(sums[VALIDATE][own], solve(train[own], penalty)[0])
            ranked.append((round(mse, 6), -penalty, which, mse))
        ranked.sort()
        keep = len(ranked) // 2 if turn < len(sums) - 1 else 1
        for n, (_, minus, which, mse) in enumerate(ranked):
            yield {"round": turn, "groups": which, "penalty": -minus, "n_rows": int(train[0, 0]), "mse": mse, "kept": n < keep}
        left = [(which, -minus) for _, minus, which, _ in ranked[:keep]]


def tune_by_halving(features: DataFrame, penalties: Sequence[float], val_ratio: float = 0.2) -> DataFrame:
    """All trials of every series: round, groups, penalty, n_rows, mse and kept.

    Round r of the four trains on the last 1/8, 1/4, 1/2 and all of a series'
    training rows, in chronological order; all are judged on its later,
    held-out rows.
    """
    rows = row_positions(features)
    n_train = train_count(F.col("n"), val_ratio)
    back = n_train - F.col("pos")  # rows between this one and the last training row
    first = F.when(back < 0, VALIDATE)
    for turn in range(1, ROUNDS):
        first = first.when(back < F.ceil(n_train / 2 ** (ROUNDS - turn)), turn)
    sums = daily_sums(rows.withColumn("first_round", first.otherwise(ROUNDS).cast("long")), FEATURES, "first_round")
    width, tried = len(FEATURES) + 2, sorted(penalties)
    schema = pa.schema([("series", pa.string()), ("round", pa.int32()), ("groups", pa.string()), ("penalty", pa.float64()), ("n_rows", pa.int64()), ("mse", pa.float64()), ("kept", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def trials() -> pa.RecordBatch:
            found = halve(totals, tried, GROUPS, FEATURES)
            return pa.RecordBatch.from_pylist([{"series": series, **trial} for trial in found], schema)

        series, totals = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["series"] != series:
                    if totals:
                        yield trials()
                    series, totals = row["series"], [np.zeros((width, width)) for _ in range(ROUNDS + 1)]
                totals[row["first_round"]] += np.frombuffer(row["sums"]).reshape(width, width)
        if totals:
            yield trials()

    return sums.repartition("series").sortWithinPartitions("series", "ts").mapInArrow(search, TRIALS)
