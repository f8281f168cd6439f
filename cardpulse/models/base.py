"""The model interface used for scoring, and two adapters for custom models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.features import FEATURES


class Model(Protocol):
    """Interface for models that map dense vectors, ordered by ``feature_columns``, to fraud probabilities."""

    feature_columns: Sequence[str]

    def probability(self, vector: Column) -> Column: ...


@dataclass(frozen=True)
class ColumnModel:
    """A model defined as a Spark expression over an array column of features."""

    probability: Callable[[Column], Column]
    feature_columns: Sequence[str] = FEATURES


@dataclass(frozen=True)
class MatrixModel:
    """Adapter for a model from any Python library. ``predict`` maps a feature matrix to one probability per row."""

    predict: Callable[[np.ndarray], np.ndarray]
    feature_columns: Sequence[str] = FEATURES

    def probability(self, vector: Column) -> Column:
        predict = self.predict

        def predict_and_validate(matrix: np.ndarray) -> np.ndarray:
            probabilities = np.asarray(predict(matrix), dtype=np.float64)
            if probabilities.shape != (len(matrix),) or not np.all(
                (probabilities >= 0) & (probabilities <= 1)
            ):
                raise ValueError(
                    "The model must return one probability in [0, 1] per vector."
                )
            return probabilities

        return map_vectors(vector, len(self.feature_columns), predict_and_validate)


def map_vectors(
    vector: Column,
    n_features: int,
    function: Callable[[np.ndarray], np.ndarray],
    return_type: str = "double",
) -> Column:
    """Apply ``function`` to Arrow batches of vectors. It must return one scalar or one array per vector.

    The UDF closure references nothing in this package, so executors need only NumPy and Arrow.
    """

    def apply(vectors: pa.Array) -> pa.Array:
        values = function(
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), n_features)
        )
        if values.ndim == 1:
            return pa.array(values)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return F.arrow_udf(apply, return_type)(vector)
