"""PCA whitening of embeddings, with principal components derived using exact arithmetic.

Entries are quantised to integers, so the scatter matrix is exact regardless of partitioning. Executors
aggregate the moments, compute the characteristic polynomial modulo each prime, and iteratively solve for
each component. The driver holds only the matrix and isolates the polynomial's roots.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.llm import exact_spectrum
from spokecast.llm.runtime import to_list_array, cast_to_long, flatten_list_array
from spokecast.session import distribute_library

# Limb width and chunk size are chosen so that sums of limb products are exact in double precision.
_LIMB_BITS, _ROWS_PER_STEP = 19, 2**14
# Tasks emit their exact partial sums as digits of this many bits.
_DIGIT_BITS = 62
_MAX_ENTRY = 2.0**61


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantisation that maps an entry ``c`` to the integer ``floor(scale * c) + offset``."""

    scale: int = 64
    offset: int = 1_000_000

    def usable(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id`` and ``embedding`` for non-empty vectors whose entries are all within the grid's range."""
        in_range = F.forall(
            "embedding",
            lambda entry: F.abs(entry.cast("double") * self.scale) < _MAX_ENTRY,
        )
        return embeddings.select(cast_to_long("vec_id"), "embedding").filter(
            in_range & (F.size("embedding") > 0)
        )

    def steps(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Split batches of valid rows into chunks and yield each chunk with its quantised vectors."""
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_STEP):
                chunk = batch.slice(start, _ROWS_PER_STEP)
                entries = (
                    flatten_list_array(chunk["embedding"])[0]
                    .astype(np.float64)
                    .reshape(chunk.num_rows, -1)
                )
                yield chunk, np.floor(self.scale * entries).astype(
                    np.int64
                ) + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    Attributes:
        grid: The quantisation applied to entries.
        n: The number of training vectors.
        sums: The exact per-dimension sums of the quantised training vectors.
        components: Unit eigenvectors of the covariance (divisor ``n``) as rows, by descending eigenvalue.
        variances: The corresponding eigenvalues, all positive.
        total_variance: The trace of the covariance.
    """

    grid: QuantizationGrid
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Whiten the valid vectors that match the fitted dimension.

        Returns:
            ``vec_id``; ``whitened``, the centred vector's projections, each divided by its standard deviation; and
            ``deviation``, the exact sum of ``(n * x - sums) ** 2``, or null if it exceeds 38 digits.
        """
        distribute_library(embeddings.sparkSession)
        valid_df = self.grid.usable(embeddings).filter(
            F.size("embedding") == len(self.sums)
        )
        return valid_df.mapInArrow(
            self._project,
            "vec_id long, whitened array<double>, deviation decimal(38, 0)",
        )

    def _project(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, vectors in self.grid.steps(batches):
            # Subtract the integer part of the mean exactly, so a large offset causes no precision loss.
            shifted, remainder = (
                vectors - (self.sums // self.n).astype(np.int64),
                self.sums % self.n,
            )
            whitened = (
                (shifted - (remainder / self.n).astype(float))
                @ self.components.T
                / np.sqrt(self.variances)
            )
            max_abs = max(int(np.abs(shifted).max()), self.n)
            shifted = (
                shifted
                if max_abs**2 * len(remainder) < 2**63
                else shifted.astype(object)
            )
            squares, products = (
                (shifted * x).sum(axis=1).astype(object)
                for x in (shifted, remainder.astype(shifted.dtype))
            )
            deviations = (
                self.n**2 * squares - 2 * self.n * products + remainder @ remainder
            )
            columns = {
                "vec_id": chunk["vec_id"],
                "whitened": to_list_array(
                    whitened.ravel(),
                    np.arange(chunk.num_rows + 1) * len(self.variances),
                ),
                "deviation": pa.array(
                    [dev if dev < 10**38 else None for dev in deviations],
                    pa.decimal128(38, 0),
                ),
            }
            yield pa.record_batch(columns)


def fit_whitening(
    embeddings: DataFrame,
    num_components: int = 32,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit the leading principal components to all valid rows of ``vec_id`` and ``embedding``.

    A vector is excluded if it is null or empty, or has an entry that is null, non-finite or beyond 2 ** 61
    after scaling. If vector lengths differ, only the most common is used (the longest on a tie). Duplicate rows
    and null ids are included, and other columns are ignored. Zero-variance directions cannot be whitened and
    yield no component, so an empty input or one of identical vectors has none. Repeated eigenvalues get a
    deterministic orthonormal basis of their eigenspace.
    """
    spark = embeddings.sparkSession
    valid_df = grid.usable(embeddings)
    distribute_library(spark)
    length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    length = (
        length_counts_df.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
        or 0
    )
    moments = _compute_moments(
        valid_df.filter(F.size("embedding") == length).select("embedding"), grid, length
    )
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, eigenvectors = _compute_leading_eigenpairs(
        spark, scatter, num_components
    )
    variances = np.array([float(eigenvalue / n**2) for eigenvalue in eigenvalues])
    return WhiteningModel(
        grid, n, sums, eigenvectors, variances, scatter.trace() / max(n, 1) ** 2
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the max absolute difference between the whitened covariance and the identity, or 0 with no components."""
    cells_df = whitened_df.select("whitened").mapInArrow(
        _compute_float_moments, "cell long, total double"
    )
    totals = (
        cells_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    if len(totals) <= 1:
        return 0.0
    means = totals.reshape(round(len(totals) ** 0.5), -1) / totals[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.identity(len(covariance))).max())


def _compute_moments(
    embeddings: DataFrame, grid: QuantizationGrid, length: int
) -> np.ndarray:
    """Return the exact sum of the outer products of ``(1, x)``, which holds the count, sums and cross products."""
    digits_df = embeddings.mapInArrow(
        partial(_compute_exact_moments, grid), "cell long, place long, digit long"
    )
    totals_df = digits_df.groupBy("cell", "place").agg(
        F.sum(F.col("digit").cast("decimal(38, 0)"))
    )
    moments = np.zeros((length + 1, length + 1), object)
    for cell, shift, total in totals_df.collect():
        moments.flat[cell] += int(total) << shift
    return moments + np.triu(moments, 1).T


def _compute_exact_moments(
    grid: QuantizationGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((1, 1), object)
    for _, vectors in grid.steps(batches):
        # Subtract the per-dimension minimum before multiplying, so entries usually fit in a single limb.
        origin = np.append(0, vectors.min(axis=0))
        rows, origin = np.insert(vectors, 0, 1, axis=1) - origin, origin.astype(object)
        shifts = range(0, int(rows.max()).bit_length(), _LIMB_BITS)
        limbs = {
            shift: (rows >> shift & 2**_LIMB_BITS - 1).astype(float) for shift in shifts
        }
        gram = sum(
            (limbs[i].T @ limbs[j]).astype(np.int64).astype(object) << i + j
            for i in shifts
            for j in shifts
        )
        cross_terms = np.outer(gram[0], origin)
        moments = (
            moments
            + gram
            + cross_terms
            + cross_terms.T
            + len(rows) * np.outer(origin, origin)
        )
    upper, shift = np.triu(moments).ravel(), 0
    while len(cells := np.flatnonzero(np.abs(upper) >> shift)):
        digits = np.sign(upper[cells]) * (
            np.abs(upper[cells]) >> shift & 2**_DIGIT_BITS - 1
        )
        yield pa.record_batch(
            {
                "cell": cells,
                "place": np.full(len(cells), shift),
                "digit": digits.astype(np.int64),
            }
        )
        shift += _DIGIT_BITS


def _compute_float_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vectors = (
        flatten_list_array(batch["whitened"]) for batch in batches if batch.num_rows
    )
    augmented = (
        np.insert(entries.reshape(len(sizes), sizes[0]), 0, 1, axis=1)
        for entries, sizes in vectors
    )
    totals = np.ravel(sum((rows.T @ rows for rows in augmented), 0.0))
    yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _compute_leading_eigenpairs(
    spark: SparkSession, scatter: np.ndarray, count: int
) -> tuple[list[Fraction], np.ndarray]:
    def build_index_df(items: list) -> DataFrame:
        return spark.range(
            len(items),
            numPartitions=max(
                min(len(items), spark.sparkContext.defaultParallelism), 1
            ),
        )

    matrix = spark.sparkContext.broadcast(scatter)
    primes = exact_spectrum.select_prime_moduli(scatter)
    residues_df = build_index_df(primes).mapInArrow(
        partial(_compute_residues, matrix, primes), "prime long, residues array<long>"
    )
    roots = exact_spectrum.largest_roots(
        exact_spectrum.chinese_remainder(dict(residues_df.collect())), count
    )
    bases_df = build_index_df(roots).mapInArrow(
        partial(_compute_null_spaces, matrix, roots), "id long, entries array<double>"
    )
    eigenvalues = [root for root, multiplicity in roots for _ in range(multiplicity)]
    return eigenvalues, flatten_list_array(bases_df.toArrow().sort_by("id")["entries"])[
        0
    ].reshape(len(eigenvalues), len(scatter))


def _compute_residues(
    matrix: Broadcast, primes: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_primes = [primes[index] for index in batch["id"].to_pylist()]
        residues = [
            exact_spectrum.characteristic_polynomial_mod(matrix.value, prime)
            for prime in batch_primes
        ]
        yield pa.record_batch({"prime": batch_primes, "residues": residues})


def _compute_null_spaces(
    matrix: Broadcast,
    roots: list[tuple[Fraction, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bases = [
            exact_spectrum.null_space(matrix.value, *roots[index])
            for index in batch["id"].to_pylist()
        ]
        yield pa.record_batch(
            {"id": batch["id"], "entries": [basis.ravel() for basis in bases]}
        )
