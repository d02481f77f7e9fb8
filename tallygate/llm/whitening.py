"""Whitening of embeddings: axes along which the vectors of a table vary by the same amount and independently."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallygate.llm.spectra import EPS, Spectrum
from tallygate.llm.storage import saved
from tallygate.llm.vectors import is_usable, matrix, summed

SPECTRUM = "n double, mean array<double>, spread array<double>, axes array<double>"
# Vectors that one task takes in, about a millisecond each, and spectra that one task merges into one.
VECTORS_PER_TASK = 20_000
MERGED_AT_ONCE = 8


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``variances`` fall, and column i of ``axes`` is the unit vector that belongs to the i-th.

    ``n`` distinct vectors were seen, with the sums ``sums``; ``total_variance`` is that of all axes together.
    ``identity_error`` is the largest entry by which the covariance of the whitened vectors misses the identity.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums) @ self.axes / np.sqrt(self.variances)

    def apply(self, vectors: DataFrame, column: str) -> DataFrame:
        """Add ``whitened``, one number per axis; rows without a usable vector of the right length are left out."""
        kept = vectors.drop("whitened").where(is_usable(F.col(column)) & (F.size(column) == len(self.sums)))
        if not len(self.variances):
            return kept.withColumn("whitened", F.array().cast("array<double>"))

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("whitened", _arrays(self.project(matrix(batch, column))))

        added = StructField("whitened", ArrayType(DoubleType()))
        return kept.mapInArrow(whiten, StructType([*kept.schema.fields, added]))


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean, without rounding the mean; whole numbers stay exact up to the division."""
    return (n * x - sums) / n


def _arrays(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).ravel()))


def _cells(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([_arrays(rows.reshape(1, -1))], ["cells"])


def _spectrum_row(s: Spectrum) -> pa.RecordBatch:
    arrays = [pa.array([s.n]), *(_arrays(np.reshape(a, (1, -1))) for a in (s.mean, s.values, s.vectors))]
    return pa.RecordBatch.from_arrays(arrays, ["n", "mean", "spread", "axes"])


def _spectra(batch: pa.RecordBatch) -> Iterator[Spectrum]:
    mean, spread, axes = (matrix(batch, c) for c in ("mean", "spread", "axes"))
    for i, n in enumerate(batch.column(0).to_pylist()):
        yield Spectrum(n, mean[i], spread[i], axes[i].reshape(len(mean[i]), -1).copy())


def _gram(rows: DataFrame, column: str, project, size: int) -> np.ndarray:
    """The sum of ``pᵀp`` over all rows, where ``p`` are their projections."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            p = project(matrix(batch, column))
            total += p.T @ p
        yield _cells(total)

    return summed(rows.mapInArrow(partial, "cells array<double>"), size * size).reshape(size, size)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Find up to ``components`` axes of most variance among the distinct vectors in ``column``.

    Each task builds the spectrum of its vectors one by one; tasks then merge spectra in rounds until one is left.
    Its axes are a start that a last pass over all vectors refines: the covariance between them is summed up
    and diagonalised, which also removes what the updates have rounded.

    Copies of a vector count once.  Null vectors, those with null or non-finite entries, and those shorter than the
    longest are left out.  Axes along which nothing varies are no components; an empty table, or one with a single
    distinct vector, has none.  Whole numbers are centred exactly while n times their size stays below 2**53.
    """
    x = vectors.where(is_usable(F.col(column))).select(F.col(column).cast("array<double>").alias("x"))
    dims = x.agg(F.max(F.size("x"))).first()[0] or 0
    rows = saved(x.where(F.size("x") == dims).distinct(), "distinct-vectors")
    n = rows.count() if dims else 0
    if not n:
        return Whitening(0, np.zeros(dims), np.zeros(0), np.zeros((dims, 0)), 0.0)

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims)
        for batch in batches:
            total += matrix(batch, "x").sum(0)
        yield _cells(total)

    sums = summed(rows.mapInArrow(sums_of, "cells array<double>"), dims)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dims)
        for batch in batches:
            for row in _centred(matrix(batch, "x"), n, sums):
                spectrum.add(row)
        yield _spectrum_row(spectrum)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dims)
        for batch in batches:
            for other in _spectra(batch):
                spectrum.merge(other)
        yield _spectrum_row(spectrum)

    parts = -(-n // VECTORS_PER_TASK)
    spectra = rows.repartition(parts).mapInArrow(grow, SPECTRUM)
    while parts > 1:
        parts = -(-parts // MERGED_AT_ONCE)
        spectra = spectra.repartition(parts).mapInArrow(merge, SPECTRUM)
    start = np.array(spectra.select("axes").first()[0]).reshape(dims, dims)

    ritz = _gram(rows, "x", lambda x: _centred(x, n, sums) @ start, dims) / n
    variances, turn = np.linalg.eigh(ritz)
    varied = np.flatnonzero(variances > dims * EPS * variances[-1])[::-1][:components]
    found = Whitening(n, sums, variances[varied], start @ turn[:, varied], float(np.trace(ritz)))
    if not len(varied):
        return found
    error = _gram(rows, "x", found.project, len(varied)) / n - np.eye(len(varied))
    return Whitening(**{**vars(found), "identity_error": float(np.abs(error).max())})
