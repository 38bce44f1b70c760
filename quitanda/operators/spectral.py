"""PCA of a sparse matrix with any number of rows, using randomized subspace iteration.

See Halko, Martinsson and Tropp, "Finding structure with randomness", 2011. Each iteration
multiplies a thin basis by the covariance matrix, computed as a sum over the rows. The covariance
matrix is never materialized: broadcast and collected data have one short row per matrix column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oversampling lets the leading components converge in a few iterations.
_NUM_OVERSAMPLES = 15
_NUM_POWER_ITERATIONS = 8


def with_principal_components(df: DataFrame, scales: np.ndarray, k: int) -> DataFrame:
    """Add ``components``, each centred row's projection onto up to ``k`` principal components.

    Each input row is a non-empty sparse vector with the value ``weight * scales[c]`` at each index
    c in ``columns``.
    """
    basis_size = min(k + _NUM_OVERSAMPLES, np.count_nonzero(scales))
    sketch = (
        np.random.default_rng(0).normal(size=(len(scales), basis_size))
        * scales[:, None]
    )
    active_cols = np.flatnonzero(scales)
    num_rows = df.count()
    basis = np.zeros_like(sketch)
    for _ in range(_NUM_POWER_ITERATIONS):
        basis[active_cols] = np.linalg.qr(sketch[active_cols])[0]
        sums = _compute_gram_product(df, basis * scales[:, None]) * scales[:, None]
        means = sums[:, 0] / num_rows
        sketch = sums[:, 1:] - num_rows * np.outer(means, means @ basis)
    eigvecs = basis @ np.linalg.eigh(basis.T @ sketch)[1][:, ::-1][:, :k]

    multiply_batch = _make_batch_multiplier(df, eigvecs * scales[:, None])
    centre = means @ eigvecs

    @F.arrow_udf("array<double>")
    def project(columns: pa.Array, weights: pa.Array) -> pa.Array:
        return pa.array(list(multiply_batch(columns, weights) - centre))

    return df.withColumn("components", project("columns", "weight"))


def _make_batch_multiplier(
    df: DataFrame, matrix: np.ndarray
) -> Callable[[pa.Array, pa.Array], np.ndarray]:
    """Broadcast a thin matrix and return a function that multiplies unscaled row batches by it."""
    broadcast_matrix = df.sparkSession.sparkContext.broadcast(matrix)

    def multiply_batch(columns: pa.Array, weights: pa.Array) -> np.ndarray:
        lengths = columns.value_lengths().to_numpy()
        gathered = broadcast_matrix.value[columns.flatten().to_numpy()]
        return (
            np.add.reduceat(gathered, np.cumsum(lengths) - lengths)
            * weights.to_numpy()[:, None]
        )

    return multiply_batch


def _compute_gram_product(df: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """Return the column sums of the unscaled matrix A, column-stacked with ``A.T @ A @ matrix``."""
    multiply = _make_batch_multiplier(df, matrix)
    shape = (len(matrix), 1 + matrix.shape[1])
    sum_cols = [f"sum_{i}" for i in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for columns, weights in (batch.columns for batch in batches):
            terms = (
                np.insert(multiply(columns, weights), 0, 1, axis=1)
                * weights.to_numpy()[:, None]
            )
            repeated = terms.repeat(columns.value_lengths().to_numpy(), axis=0)
            np.add.at(sums, columns.flatten().to_numpy(), repeated)
        active_cols = np.flatnonzero(sums[:, 0])
        yield pa.record_batch(
            [active_cols, *sums[active_cols].T], ["column", *sum_cols]
        )

    schema = ", ".join(["column long", *(f"{name} double" for name in sum_cols)])
    partial_sums = df.select("columns", "weight").mapInArrow(sum_partition, schema)
    active_cols, *totals = (
        partial_sums.groupBy("column").sum(*sum_cols).toArrow().columns
    )
    sums = np.zeros(shape)
    sums[active_cols.to_numpy()] = np.column_stack(totals)
    return sums
