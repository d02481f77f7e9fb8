"""Gap-based sessionisation that does not put one key's whole history in one task.

A session of a key (an account, a visitor) starts at its first row and at
every row more than ``gap`` after the previous row; a gap of exactly ``gap``
continues it.

Time is cut into buckets of width ``gap``.  Two rows in one bucket are always
closer than the gap, so a session can only start at a bucket's first row.
Rows are therefore combined to one summary per (key, bucket) before the shuffle,
and one window over a key's summaries finds the sessions.  Their number is
bounded by the time span, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "gap_bucket"


def _micros(ts: str | Column) -> Column:
    return F.unix_micros((F.col(ts) if isinstance(ts, str) else ts).cast("timestamp"))


def _with_bucket(df: DataFrame, ts: str, gap_seconds: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(_micros(ts) / F.lit(gap_seconds * 1_000_000)))


def session_parts(df: DataFrame, keys: list[str], ts: str, gap_seconds: int, *measures: Column) -> DataFrame:
    """One row per (key, bucket): first_ts, last_ts, ``measures`` over its rows, and session_start.

    Grouping the parts by key and session_start gives whole sessions.  Rows with NULL ``ts`` must be removed
    beforehand.  Key columns may hold NULLs; NULL is one key value.
    """
    parts = _with_bucket(df, ts, gap_seconds).groupBy(*keys, BUCKET).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), *measures
    )
    order = Window.partitionBy(*keys).orderBy(BUCKET)
    before = F.lag("last_ts").over(order)
    starts = before.isNull() | (_micros("first_ts") - _micros(before) > gap_seconds * 1_000_000)
    return parts.withColumn("session_start", F.when(starts, F.col("first_ts"))).withColumn(
        "session_start", F.max("session_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def with_session_start(
    df: DataFrame, keys: list[str], ts: str, gap_seconds: int, among: DataFrame | None = None
) -> DataFrame:
    """Add session_start to every row, for measures that cannot be combined per bucket.

    Sessions are those of ``among``, which holds at least the rows of ``df``; by default of ``df`` itself.
    """
    parts = session_parts(df if among is None else among, keys, ts, gap_seconds)
    cols = [*keys, BUCKET]
    parts = parts.select(*[F.col(c).alias(f"part_{c}") for c in cols], "session_start")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"part_{c}"))
    return _with_bucket(df, ts, gap_seconds).join(parts, same).drop(BUCKET, *[f"part_{c}" for c in cols])
