"""Jobs on the event store that ``jobs.ingest_usage`` writes: erasure of deleted accounts and monthly statements.

A store is a folder with two tables: ``events``, partitioned by day, and ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators import access, statements, usage
from tallygate.plans.jobs import KEPT_COLUMNS, ingest_usage, output_folder, write_days, write_replace
from tallygate.session import stored_table
from tallygate.sources.tables import Tables, declared_schema

PERSONAL = ["username", "session_id", "props"]


# ------------------------------------------------------------------- erasure
def erased(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """``rows`` without what is personal in those of ``deleted`` accounts (realm, username)."""
    flagged = rows.join(deleted.select("realm", "username", F.lit(True).alias("is_deleted")), ["realm", "username"], "left")
    personal = {c: F.when(F.col("is_deleted").isNull(), F.col(c)) for c in PERSONAL}
    return flagged.withColumns(personal).select(*rows.columns)


def _rewritten(spark: SparkSession, store: str) -> tuple[str, DataFrame] | None:
    """The name and new rows of a table whose rewrite was ready but not yet logged as done."""
    log = stored_table(spark, f"{store}/erasure/log")
    last = None if log is None else log.orderBy(F.desc("step")).first()
    if last is None or last["state"] == "done":
        return None
    return last["name"], spark.read.parquet(f"{store}/erasure/{last['name']}")


def _log(spark: SparkSession, store: str, name: str, state: str) -> None:
    log = stored_table(spark, f"{store}/erasure/log")
    step = 0 if log is None else log.count()
    spark.createDataFrame([(step, name, state)], "step int, name string, state string").write.mode("append").parquet(f"{store}/erasure/log")


def finish_erasure(spark: SparkSession, store: str) -> None:
    """Complete an erasure that was stopped while its new rows took the place of the old ones.

    This can be repeated any number of times.  Call it before anything else reads or writes a store on which an
    erasure may have been stopped.
    """
    found = _rewritten(spark, store)
    if found:
        name, rows = found
        write_days(rows, f"{store}/events") if name == "events" else write_replace(rows, f"{store}/{name}")
        _log(spark, store, name, "done")
        write_replace(spark.createDataFrame([], rows.schema), f"{store}/erasure/{name}")


def erase_accounts(spark: SparkSession, store: str, deleted: DataFrame) -> DataFrame:
    """Erase the personal data of ``deleted`` accounts (realm, username) from a store, and return its events.

    No event is removed and no value changes, so all totals stay.  Of the events only days that hold some of these
    accounts are rewritten; the quarantine only if it holds some.  New rows are first written beside the
    table and logged as ready, then they take the place of the old ones.  A stop before the log entry leaves
    the table as it was; after it the next run completes the step, so no event is lost or doubled.
    """
    finish_erasure(spark, store)
    for name in ("events", "quarantine"):
        table = stored_table(spark, f"{store}/{name}")
        if table is None:
            continue
        affected = table.join(deleted, ["realm", "username"], "left_semi")
        if name == "events":
            days = [row.day for row in affected.select("day").distinct().collect()]  # one value per calendar day
            table = table.where(F.col("day").isin(days))
        if not affected.isEmpty():
            write_replace(erased(table, deleted), f"{store}/erasure/{name}")
            _log(spark, store, name, "ready")
            finish_erasure(spark, store)
    return stored_events(spark, store)


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    """The kept events of a store, which may have none yet."""
    none = usage.kept_events(spark.createDataFrame([], declared_schema("usage_events"))).select(*KEPT_COLUMNS)
    return none if stored_table(spark, f"{store}/events") is None else spark.read.schema(none.schema).parquet(f"{store}/events")


def account_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the usage feed and erase the accounts that the latest realm export no longer holds."""
    store = output_folder(spark, "account_erasure", base)
    finish_erasure(spark, store)
    ingest_usage(Tables(spark, base).usage_events, store)
    return erase_accounts(spark, store, access.deleted_accounts(Tables(spark, base).exported_users)).select(*KEPT_COLUMNS)


# ---------------------------------------------------------------- statements
def update_statements(kept: DataFrame, path: str) -> DataFrame:
    """Bring the statements table at ``path``, partitioned by month, up to date with a store's events.

    The latest month stored may still have been open, so it is written again, with all later ones.  Earlier months
    have ended: neither are their events read nor their files touched.
    """
    spark = kept.sparkSession
    stored = stored_table(spark, path)
    if stored is not None:
        latest = stored.agg(F.max("statement_month")).first()[0]
        kept = kept.where(F.col("received_at") >= usage.wall_clock(latest))
    return write_days(statements.monthly_statements(kept), path, "statement_month").select(*statements.STATEMENT_COLUMNS)


def monthly_statements(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the usage feed and close its months."""
    store = output_folder(spark, "monthly_statements", base)
    ingest_usage(Tables(spark, base).usage_events, store)
    return update_statements(stored_events(spark, store), f"{store}/statements")
