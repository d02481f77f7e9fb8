"""Dense 1..N numbering of a whole table by a sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the table is range-partitioned by the sort (a distributed sort),
each partition numbers its own rows, and a per-partition row count (one
row per partition) gives every partition its offset.  The numbered rows are
checkpointed first: sorted twice, the two uses could be cut at other places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... over the whole table in ``order`` (ties broken by ``order`` itself)."""
    sorted_df = df.orderBy(*order).withColumn("__part", F.spark_partition_id())
    within = Window.partitionBy("__part").orderBy(*order)
    checkpoint_root(df.sparkSession)
    numbered = sorted_df.withColumn("__local", F.row_number().over(within)).checkpoint()
    sizes = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop("__part", "__local", "__offset")
    )
