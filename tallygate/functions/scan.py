"""Running scans over long ordered sequences without one task per sequence.

A plain window ``partitionBy(file).orderBy(line_no)`` sends a whole file
(or a whole group's member list) to a single task.  The helper here splits
each sequence into fixed-size blocks of the ordering column, scans every
block in its own window partition, and carries what happened before the
block in from a small per-block summary table (one row per block, so it
stays small however large the input grows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scan_markers(
    df: DataFrame,
    by: list[str],
    order: str,
    marker: Column | None = None,
    carry: Column | None = None,
    last_name: str | None = None,
    counts: dict[str, Column] | None = None,
    block_size: int = 1 << 16,
) -> DataFrame:
    """Add running values along ``order`` within each ``by`` group.

    * ``last_name``: the ``carry`` value of the latest row at or before this
      one where ``marker`` is true (NULL before the first marker);
    * every entry of ``counts``: the number of rows at or before this one
      (inclusive) where its flag is true.

    ``order`` must be an integral column, unique within ``by``.
    """
    counts = counts or {}
    blk = "__scan_block"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)))
    inside = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    block_aggs, block_cols, finals, temps = [], [], [], [blk]

    if last_name is not None:
        d = d.withColumn("__scan_m", F.coalesce(marker, F.lit(False)))
        d = d.withColumn("__scan_v", F.when(F.col("__scan_m"), carry))
        d = d.withColumn("__scan_last_in", F.last("__scan_v", ignorenulls=True).over(inside))
        block_aggs.append(F.max_by("__scan_v", F.when(F.col("__scan_m"), F.col(order))).alias("__scan_bl"))
        block_cols.append(F.last("__scan_bl", ignorenulls=True).over(before).alias("__scan_prev_last"))
        finals.append((last_name, F.coalesce(F.col("__scan_last_in"), F.col("__scan_prev_last"))))
        temps += ["__scan_m", "__scan_v", "__scan_last_in", "__scan_prev_last"]

    for i, (name, flag) in enumerate(counts.items()):
        f, cin, bc, prev = f"__scan_f{i}", f"__scan_in{i}", f"__scan_bc{i}", f"__scan_prev{i}"
        d = d.withColumn(f, F.coalesce(flag, F.lit(False)).cast("long"))
        d = d.withColumn(cin, F.sum(f).over(inside))
        block_aggs.append(F.sum(f).alias(bc))
        block_cols.append(F.coalesce(F.sum(bc).over(before), F.lit(0)).alias(prev))
        finals.append((name, F.col(prev) + F.col(cin)))
        temps += [f, cin, prev]

    blocks = d.groupBy(*by, blk).agg(*block_aggs).select(*by, blk, *block_cols)
    out = d.join(blocks, on=[*by, blk], how="left")
    for name, expr in finals:
        out = out.withColumn(name, expr)
    return out.drop(*temps)
