"""Reports delivered as files: each account's rows in a folder of its own, as CSV, JSON or Parquet.

Folders are named ``account_realm=<realm>/account_username=<username>``.  In these names, what a URL would escape is
written with ``!`` for its percent sign, and ``~`` stands before every capital letter, so two accounts never share
a folder, not even on file systems that ignore case.  The files hold the names as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# These keep white space, quotes, line breaks and the difference between '' and NULL, which is written as \N.
CSV_OPTIONS = {
    "header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
FORMATS = {
    "csv": CSV_OPTIONS | {"timestampNTZFormat": TIMESTAMP_FORMAT},
    "json": {"timestampNTZFormat": TIMESTAMP_FORMAT},
    "parquet": {},
}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# File systems allow names of 255 bytes.
LONGEST_NAME = 200


def folder_name(name: Column) -> Column:
    """A file name for any text; ``account_name`` reads it back unless the text is very long.

    A name of more than ``LONGEST_NAME`` characters keeps its start and ends in ``~~`` and a hash of the text.
    """
    marked = F.replace(F.regexp_replace(F.url_encode(name), "([A-Z])", r"~$1"), F.lit("%"), F.lit("!"))
    short = F.concat(F.substring(marked, 1, LONGEST_NAME - 66), F.lit("~~"), F.sha2(name, 256))
    return F.when(name == "", "~").when(F.length(marked) > LONGEST_NAME, short).otherwise(marked)


def account_name(folder: Column) -> Column:
    """The text that ``folder_name`` was given."""
    return F.url_decode(F.translate(folder, "!~", "%"))


def _tasks(spark: SparkSession) -> int:
    """A few tasks for every core, for work on many small files."""
    return 4 * spark.sparkContext.defaultParallelism


def write_account_folders(report: DataFrame, path: str, kind: str) -> None:
    """Deliver ``report`` (realm, username and more) as files of ``kind``, replacing the whole delivery at ``path``.

    One task writes all of an account's rows as one file.  What takes time is the number of files, not their size, so the
    number of tasks is given and Spark does not join small ones.  Hand over a stored report: Spark clears the old
    delivery before it writes, so nothing that could fail should still have to be computed then.
    """
    folders = {"account_realm": folder_name(F.col("realm")), "account_username": folder_name(F.col("username"))}
    tasks = max(_tasks(report.sparkSession), int(report.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = report.withColumns(folders).repartition(tasks, *folders)
    rows.write.mode("overwrite").partitionBy(*folders).options(**FORMATS[kind]).format(kind).save(path)


def read_account_folders(spark: SparkSession, path: str, kind: str, schema: StructType) -> DataFrame:
    """All rows of a delivery, exactly as ``write_account_folders`` was given them.

    Spark would list the folders in one task each, for each realm anew; here a task lists many of them.
    """
    lines = {"csv": {"multiLine": True, "lineSep": "\n"}}.get(kind, {})
    reader = spark.read.schema(schema).options(**FORMATS[kind], **lines, mode="FAILFAST" if kind != "parquet" else None)
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(_tasks(spark)))
    try:
        return reader.option("recursiveFileLookup", True).format(kind).load(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)
