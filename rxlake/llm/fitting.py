"""Shared classifier training utilities: bounded sampling of training data and minimisation of a smooth loss."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample at most `max_rows` labelled documents by id hash, returning `text`, `label` and `id`.

    Rows with a null id or label are dropped, and null text becomes an empty string. Rows are deduplicated by id and
    by text, keeping the highest label, so that a heavily duplicated document does not dominate training.
    """
    valid = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(
        col(id_column).alias("id"), coalesce(text_column, lit("")).alias("text")
    )
    # Safe to broadcast: `sampled_labels` has at most `max_rows` rows and two numeric columns.
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    return sample.groupBy("text").agg(
        F.max("label").alias("label"), F.min("id").alias("id")
    )


class SparseRows:
    """A sparse matrix with `width` columns, built from per-row lists of column indices and values."""

    def __init__(self, columns: pa.ChunkedArray, values: pa.ChunkedArray, width: int):
        self.height, self.width = len(columns), width
        self._rows = np.repeat(np.arange(self.height), pc.list_value_length(columns))
        self._columns = pc.list_flatten(columns).to_numpy().astype(np.int64)
        self._values = pc.list_flatten(values).to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        return np.bincount(
            self._rows, self._values * weights[self._columns], self.height
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product `X.T @ weights`."""
        return np.bincount(
            self._columns, self._values * weights[self._rows], self.width
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective, x0: np.ndarray, max_steps: int = 500, tolerance: float = 1e-8
) -> np.ndarray:
    """Minimise `objective`, which returns its value and gradient, using L-BFGS with backtracking line search."""
    x, history = x0, deque(maxlen=12)
    value, gradient = objective(x)
    for _ in range(max_steps):
        step = -_times_inverse_hessian(gradient, history)
        while not (trial := objective(x + step))[0] <= value + 1e-4 * gradient @ step:
            step = step / 2
        grad_delta = trial[1] - gradient
        improvement = value - trial[0]
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        x, (value, gradient) = x + step, trial
        if improvement <= tolerance * abs(value):
            break
    return x


def _times_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_delta @ vector / (step @ grad_delta)) * step
    return vector
