"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Each task sums its vectors, then the outer products of the centred vectors in a second pass. Spark
aggregates these element-wise, so only one width-by-width matrix is collected to the driver. Its
eigenvectors are computed in single precision and refined; see `eigen`. No vectors are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc
from pyspark.sql.types import IntegralType

from plotscout.llm.arrays import sizes_to_offsets, to_list_array
from plotscout.llm.eigen import refined_eigh
from plotscout.operators.frames import summarize

# At this width, the collected covariance matrix and the components take 128 MB each.
MAX_DIMENSIONS = 4096

_HALF_WORD_BASE = np.int64(1 << 32)


class Moments(NamedTuple):
    """The vector `count`, per-dimension `sums` and population covariance.

    Sums of integer vectors are exact and stored as Python integers.
    """

    count: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


class Whitening(NamedTuple):
    """A fitted model: input moments, leading `components` (as columns) and their `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(
        self, vectors: DataFrame, column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Set the `output` column to the whitened vectors in a single map pass.

        The output is null for vectors that `fit_whitening` would exclude. All rows and other
        columns are preserved.
        """
        matrix = self.components / np.sqrt(self.variances)
        broadcast_params = vectors.sparkSession.sparkContext.broadcast(
            (self.moments.mean, matrix)
        )

        @arrow_udf("array<double>")
        def whiten(batch: pa.Array) -> pa.Array:
            mean, matrix = broadcast_params.value
            rows, is_valid = _extract_valid_vectors(batch, len(mean))
            offsets = pa.array(sizes_to_offsets(is_valid * matrix.shape[1]), pa.int32())
            values = ((rows - mean) @ matrix).ravel()
            return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

        return vectors.withColumn(output, whiten(column))

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity."""
        whitened_df = self.transform(vectors.select(column), column, output=column)
        covariance = compute_moments(whitened_df, column).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def fit_whitening(
    vectors: DataFrame, components: int | None = None, column: str = "embedding"
) -> Whitening:
    """Fit a whitening model on a vector column, keeping the leading `components` (default: all).

    Vectors that are null, empty, or contain a null or non-finite entry are excluded. Only the most
    common dimension is used, with ties going to the largest. Duplicate rows are all counted, and
    other columns are ignored. Components with equal variance form an arbitrary orthogonal basis.
    Zero-variance directions cannot be whitened and are dropped, so empty or constant input yields
    no components. Raises ValueError if the dimension exceeds `MAX_DIMENSIONS`.
    """
    moments = compute_moments(vectors, column)
    if not moments.count:
        return Whitening(moments, np.zeros(0), np.zeros((0, 0)))
    variances, eigenvectors = refined_eigh(moments.covariance)
    epsilon = len(variances) * np.finfo(np.float64).eps
    tolerance = max(
        epsilon * variances[0], (epsilon * np.linalg.norm(moments.mean)) ** 2
    )
    component_idx = np.flatnonzero(variances > tolerance)[:components]
    return Whitening(moments, variances[component_idx], eigenvectors[:, component_idx])


def compute_moments(vectors: DataFrame, column: str = "embedding") -> Moments:
    """Compute moments of the vectors `fit_whitening` accepts, centring them before multiplying."""
    input_df = vectors.select(col(column).alias("vector"))
    is_integral = isinstance(input_df.schema[0].dataType.elementType, IntegralType)
    sum_type = "decimal(38,0)" if is_integral else "double"
    partial_sums_df = input_df.mapInArrow(
        _sum_by_width, f"width int, count long, sums array<{sum_type}>"
    )
    entries_df = partial_sums_df.selectExpr(
        "width", "count", "posexplode(sums) AS (place, value)"
    )
    totals = summarize(
        entries_df, ["width", "place"], "sum(count) AS count", "sum(value) AS value"
    )
    top_rows = totals.orderBy(desc("count"), desc("width"), "place").take(
        MAX_DIMENSIONS
    )
    if not top_rows:
        return Moments(0, [], np.zeros((0, 0)))
    width = top_rows[0]["width"]
    count = top_rows[0]["count"]
    if width > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have {MAX_DIMENSIONS} entries, not {width}")
    sums = [(int if is_integral else float)(row.value) for row in top_rows[:width]]
    moments = Moments(count, sums, np.zeros((width, width)))

    products_df = input_df.mapInArrow(
        partial(_sum_products, moments.mean), "sums array<double>"
    )
    entries_df = products_df.selectExpr("posexplode(sums) AS (place, value)")
    totals = (
        summarize(entries_df, ["place"], "sum(value) AS value")
        .toArrow()
        .sort_by("place")
    )
    residual_mean, upper_triangle = np.split(
        totals["value"].to_numpy() / count, [width]
    )
    rows, columns = np.triu_indices(width)
    upper_triangle = (
        upper_triangle - residual_mean[rows] * residual_mean[columns]
    )  # Correct for rounding in the mean
    if not np.isfinite(upper_triangle).all():
        raise ValueError("The vectors' variance is too large for double precision")
    moments.covariance[rows, columns] = moments.covariance[columns, rows] = (
        upper_triangle
    )
    return moments


def _extract_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors of the given width as a matrix, and their row mask in the batch."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == width) & (
        width > 0
    )
    entries = vectors.filter(is_valid).flatten()
    shape = (int(is_valid.sum()), width)
    is_finite = pc.is_finite(entries).fill_null(False).to_numpy(zero_copy_only=False)
    is_finite_row = is_finite.reshape(shape).all(axis=1)
    is_valid[is_valid] = is_finite_row
    return entries.fill_null(0).to_numpy().reshape(shape)[is_finite_row], is_valid


def _sum_by_width(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, sums = defaultdict(int), defaultdict(int)
    for batch in batches:
        for width in pc.list_value_length(batch[0]).drop_null().unique().to_pylist():
            rows, _ = _extract_valid_vectors(batch[0], width)
            counts[width] += len(rows)
            if np.issubdtype(
                rows.dtype, np.integer
            ):  # Sum 32-bit halves to avoid overflow
                high, low = (
                    half.sum(axis=0).astype(object)
                    for half in np.divmod(rows, _HALF_WORD_BASE)
                )
                sums[width] += high * int(_HALF_WORD_BASE) + low
            else:
                sums[width] += rows.sum(axis=0, dtype=np.float64)
    for width in filter(counts.get, counts):
        values = pa.array(
            sums[width], pa.decimal128(38) if sums[width].dtype == object else None
        )
        columns = [
            pa.array([width], pa.int32()),
            [counts[width]],
            to_list_array(values, [0, width]),
        ]
        yield pa.record_batch(columns, ["width", "count", "sums"])


def _sum_products(
    mean: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row: centred vector sums, then the upper triangle of the summed outer products."""
    centred_sums = np.zeros(len(mean))
    products = np.zeros((len(mean), len(mean)))
    for batch in batches:
        centred = _extract_valid_vectors(batch[0], len(mean))[0] - mean
        centred_sums += centred.sum(axis=0)
        products += centred.T @ centred
    sums = np.concatenate([centred_sums, products[np.triu_indices(len(mean))]])
    yield pa.record_batch({"sums": to_list_array(sums, [0, len(sums)])})
