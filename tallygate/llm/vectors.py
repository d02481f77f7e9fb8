"""Helpers for columns that hold one numeric array per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for an array without null, NaN or infinite entries; false for null."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrix(batch: pa.RecordBatch, column: str, kind: type = np.float64) -> np.ndarray:
    """The arrays of ``column``, all of one length, as the rows of a matrix."""
    values = batch.column(batch.schema.get_field_index(column)).flatten().to_numpy(zero_copy_only=False)
    return values.astype(kind).reshape(batch.num_rows, -1)


def summed(partial: DataFrame, size: int) -> np.ndarray:
    """Add up the arrays of column ``cells``, each of ``size`` numbers, over all rows."""
    rows = partial.select(F.posexplode("cells").alias("at", "cell")).groupBy("at").agg(F.sum("cell").alias("cell"))
    out = np.zeros(size)
    for row in rows.collect():
        out[row.at] = row.cell
    return out
