"""Structured Streaming jobs over the event feed and the report request log.

Every stream checkpoints its progress (offsets and, where Spark keeps it,
aggregation state) under a checkpoint location; a stopped query restarted
from the same location resumes without losing or repeating input.

Exactly-once first deliveries need more than Spark's streaming
``dropDuplicates``: repeat deliveries of an event may differ, and the first
(least received_at) must win even when two deliveries fall into one
micro-batch.  Those streams therefore run a ``foreachBatch`` step that keeps
the first delivery per event of the batch, drops ids emitted by earlier
batches, and writes the batch's rows into a partition named by the batch
id, so a replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators import usage
from tallygate.operators.usage import merge_totals
from tallygate.functions.text import decimal_total
from tallygate.operators.requests import outcome_columns
from tallygate.plans.jobs import output_folder
from tallygate.session import stored_table
from tallygate.sources.tables import declared_schema

HOURLY_KEY = ["window_start", "realm", "event_type"]


def table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` as a stream with the table's declared schema.

    The table may be a folder of files (new files are picked up as they
    land) or a single local file, streamed from its folder by file name.
    """
    reader = spark.readStream.schema(declared_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{base.rstrip('/')}/{name}.parquet"
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(os.path.dirname(path))
    return reader.parquet(path)


class FirstDeliveries:
    """``foreachBatch`` step: emit each event once, at its first delivery.

    Emitted events land in ``<out>/events`` partitioned by batch id.  With
    ``hourly`` the batch's emitted events are also merged into hourly totals
    at ``<out>/hourly``, partitioned by day; days already merged by a
    replayed batch are skipped.
    """

    def __init__(self, out: str, hourly: bool = False):
        self.out = out
        self.hourly = hourly

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events_path = f"{self.out}/events"
        first = usage.usage_dedup(batch).drop("n_deliveries")
        emitted = stored_table(spark, events_path)
        if emitted is not None:
            first = first.join(emitted.filter(F.col("batch") < batch_id).select("event_id"), "event_id", "left_anti")
        first = first.checkpoint()
        first.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(events_path)
        if self.hourly:
            self._merge_hourly(spark, first, batch_id)

    def _merge_hourly(self, spark: SparkSession, first: DataFrame, batch_id: int) -> None:
        path = f"{self.out}/hourly"
        ev = first.filter(F.col("ts").isNotNull()).withColumn("window_start", F.date_trunc("hour", "ts").cast("timestamp_ntz"))
        stored = stored_table(spark, path)
        old = None
        if stored is not None:
            replayed = stored.filter(F.col("applied_batch") == batch_id).select("day").distinct()
            ev = ev.withColumn("day", F.to_date("window_start")).join(replayed, "day", "left_anti").drop("day")
            old = stored.filter(F.col("applied_batch") < batch_id).drop("applied_batch", "day")
        add = ev.groupBy(*HOURLY_KEY).agg(
            F.count(F.lit(1)).alias("n_events"), F.sum(F.col("value").cast("decimal(18,2)")).alias("total")
        )
        if old is not None:
            touched = add.select(F.to_date("window_start").alias("day")).distinct()
            old = old.withColumn("day", F.to_date("window_start")).join(F.broadcast(touched), "day", "left_semi").drop("day")
        merged = merge_totals(old, add, HOURLY_KEY)
        merged = merged.withColumn("day", F.to_date("window_start")).withColumn("applied_batch", F.lit(batch_id)).checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def dedup_stream(stream: DataFrame, out: str) -> DataFrame:
    """Run the exactly-once event stream into ``<out>/events``; return the emitted events."""
    run_to_end(stream, FirstDeliveries(out), f"{out}/_checkpoint")
    spark = stream.sparkSession
    return spark.read.schema(declared_schema("usage_events")).parquet(f"{out}/events").select(*usage.EVENT_COLUMNS)


def hourly_stream(stream: DataFrame, out: str) -> DataFrame:
    """Run the exactly-once event stream with hourly totals; return the hourly table."""
    run_to_end(stream, FirstDeliveries(out, hourly=True), f"{out}/_checkpoint")
    spark = stream.sparkSession
    hourly = stored_table(spark, f"{out}/hourly")
    if hourly is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, realm string, event_type string, n_events bigint, total_value double")
    return hourly.select(*HOURLY_KEY, "n_events", F.col("total").cast("double").alias("total_value"))


# ------------------------------------------------------------- request monitor
class ReplaceDays:
    """``foreachBatch`` step for update-mode aggregates: replace changed rows, day by day.

    Update mode hands over the complete current value of every changed
    window, so the stored rows of those days are replaced by the stored rows
    not changed plus the changed ones; replaying a batch rewrites the same
    values.
    """

    def __init__(self, path: str, key: list[str], time_column: str = "window_start"):
        self.path, self.key, self.time_column = path, key, time_column

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("day", F.to_date(self.time_column)).checkpoint()
        stored = stored_table(spark, self.path)
        if stored is not None:
            days = changed.select("day").distinct()
            kept = stored.join(F.broadcast(days), "day", "left_semi")
            cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"c.{k}")) for k in self.key]
            kept = kept.alias("s").join(changed.alias("c"), cond, "left_anti")
            changed = kept.unionByName(changed).checkpoint()
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)


def request_monitor(stream: DataFrame, out: str) -> DataFrame:
    """Per-minute request counts by outcome, kept current by a stateful streaming aggregation."""
    rows = outcome_columns(stream).select("ts", "outcome", "hidden_http_error")
    agg = rows.groupBy(F.window("ts", "1 minute").start.alias("window_start"), "outcome").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("hidden_http_error"), True)).alias("n_hidden_errors"),
    )
    path = f"{out}/by_minute"
    query = (
        agg.writeStream.outputMode("update").foreachBatch(ReplaceDays(path, ["window_start", "outcome"]))
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    spark = stream.sparkSession
    result = stored_table(spark, path)
    if result is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, outcome string, n_requests bigint, n_hidden_errors bigint")
    return result.select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "outcome", "n_requests", "n_hidden_errors")


# -------------------------------------------------------- watermarked hourly
def watermarked_hourly(stream: DataFrame, out: str, lateness: str = "2 hours", clock_error: str = "1 hour") -> DataFrame:
    """Hourly usage per account, final once the event-time watermark passes the hour.

    Events more than ``lateness`` behind the greatest event time seen are
    dropped; repeats are removed within the same lateness bound.  Finished
    hours are appended to a parquet table through Spark's exactly-once file
    sink.  An event stamped more than ``clock_error`` after its arrival is left
    out: a single client clock years ahead would end all hours to come.
    """
    # Watermarks work on TIMESTAMP; the feed's wall-clock times are read as UTC.
    possible = F.col("ts") <= F.col("received_at") + F.expr(f"INTERVAL {clock_error}")
    ev = stream.filter(possible).withColumn("event_time", F.col("ts").cast("timestamp"))
    ev = ev.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])
    agg = ev.groupBy(F.window("event_time", "1 hour").alias("w"), "realm", "username").agg(
        F.count(F.lit(1)).alias("n_events"), decimal_total(F.col("value")).alias("total_value")
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "realm", "username", "n_events", "total_value",
    )
    path = f"{out}/hourly"
    query = (
        agg.writeStream.outputMode("append").format("parquet").option("path", path)
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(path)


# ------------------------------------------------------------ named queries
def usage_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each event of the feed exactly once, at its first delivery."""
    return dedup_stream(table_stream(spark, base, "usage_events"), output_folder(spark, "usage_stream_dedup", base))


def usage_stream_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly events and value per realm and event type, late events included."""
    return hourly_stream(table_stream(spark, base, "usage_events"), output_folder(spark, "usage_stream_hourly", base))


def request_stream_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute report request counts by outcome."""
    return request_monitor(table_stream(spark, base, "report_requests"), output_folder(spark, "request_stream_monitor", base))


def usage_stream_watermarked(spark: SparkSession, base: str) -> DataFrame:
    """Hourly usage per account, finalised after a two-hour lateness limit."""
    return watermarked_hourly(table_stream(spark, base, "usage_events"), output_folder(spark, "usage_stream_watermarked", base))
