"""Scoring with a model that the user brings along: any object with ``predict``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from evpanel.schemas import DEFAULT_LAGS, FEATURES


class Model(Protocol):
    def predict(self, features: pd.DataFrame) -> Sequence[float]:
        """One number per row, in row order."""


class MedianReturn:
    """Expects the median of the last returns to come again."""

    def __init__(self, n_lags: int = DEFAULT_LAGS):
        self.columns = [f"RET_{k}" for k in range(1, n_lags + 1)]

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        return features[self.columns].median(axis=1).to_numpy()


def score(features: DataFrame, model: Model, names: Sequence[str] = FEATURES) -> DataFrame:
    """Add y_hat, the model's output, to every feature row.

    The object is sent to the tasks, which call it with tables of the columns
    ``names`` in this order; a missing value is NaN there. How many rows a call
    gets is not fixed. A call that returns another number of values than rows
    fails the job; NaN becomes null.
    """
    names = list(names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            found = np.asarray(model.predict(batch[names].astype("float64")), dtype="float64")
            if found.shape not in ((len(batch),), (len(batch), 1)):
                raise ValueError(f"the model returned an array of shape {found.shape} for {len(batch)} rows")
            yield batch.assign(y_hat=pd.Series(found.ravel(), index=batch.index).astype(object).where(~np.isnan(found.ravel()), None))

    schema = T.StructType([*(f for f in features.schema if f.name != "y_hat"), T.StructField("y_hat", T.DoubleType())])
    return features.drop("y_hat").mapInPandas(run, schema)
