"""Intermediate tables of a job, kept in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallygate.session import fresh_folder

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as read back.

    Later steps then start from the stored rows: nothing is computed twice, and a lost executor costs
    only the tasks it was running.  The shuffle files of the write are deleted as soon as it is done.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def all_settled(build: Callable[[], list[DataFrame]], *names: str) -> list[DataFrame]:
    """Save the tables that ``build`` returns, then delete those that were saved on the way to them."""
    passing: list[str] = []
    outer = _passing.set(passing)
    try:
        made = build()
    finally:
        _passing.reset(outer)
    results = [saved(df, name) for df, name in zip(made, names, strict=True)]
    for path in passing:
        _delete(results[0].sparkSession, path)
    return results


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Save what ``build`` returns, then delete the tables that were saved on the way to it."""
    return all_settled(lambda: [build()], name)[0]
