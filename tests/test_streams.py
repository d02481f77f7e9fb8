"""Streams over a feed that arrives in several files, with a restart in the middle."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallygate.operators import usage
from tallygate.operators.requests import outcome_columns
from tallygate.sources.tables import Tables
from tallygate.streaming import streams

from compare import sorted_rows

N_FILES = 4


def land_in_order(df, folder: str, name: str, order: str, first: int, last: int) -> None:
    """Append parts ``first``..``last`` of ``df`` (split by ``order``) as files of ``<folder>/<name>.parquet``."""
    ranked = df.withColumn("__part", F.ntile(N_FILES).over(Window.orderBy(order)))
    for part in range(first, last + 1):
        ranked.filter(F.col("__part") == part).drop("__part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows_of(df, columns):
    return sorted_rows(df.collect(), columns)


def test_dedup_and_hourly_streams_match_batch(spark, odd_dir, tmp_path):
    events = Tables(spark, odd_dir).usage_events
    feed = str(tmp_path / "feed")
    out_dedup, out_hourly = str(tmp_path / "dedup"), str(tmp_path / "hourly")
    land_in_order(events, feed, "usage_events", "received_at", 1, 2)
    streams.dedup_stream(streams.table_stream(spark, feed, "usage_events", files_per_batch=1), out_dedup)
    streams.hourly_stream(streams.table_stream(spark, feed, "usage_events", files_per_batch=1), out_hourly)
    # The rest of the feed arrives after a stop; both queries restart from their checkpoints.
    land_in_order(events, feed, "usage_events", "received_at", 3, N_FILES)
    got = streams.dedup_stream(streams.table_stream(spark, feed, "usage_events", files_per_batch=1), out_dedup)
    want = usage.usage_dedup(events).drop("n_deliveries")
    assert rows_of(got, want.columns) == rows_of(want, want.columns)

    hourly = streams.hourly_stream(streams.table_stream(spark, feed, "usage_events", files_per_batch=1), out_hourly)
    batch = (
        want.filter(F.col("ts").isNotNull())
        .groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"), "realm", "event_type")
        .agg(F.count(F.lit(1)).alias("n_events"), usage.decimal_total(F.col("value")).alias("total_value"))
    )
    assert rows_of(hourly, batch.columns) == rows_of(batch, batch.columns)


def test_request_monitor_matches_batch(spark, small_dir, tmp_path):
    requests = Tables(spark, small_dir).report_requests
    feed, out = str(tmp_path / "feed"), str(tmp_path / "monitor")
    land_in_order(requests, feed, "report_requests", "ts", 1, 2)
    streams.request_monitor(streams.table_stream(spark, feed, "report_requests", files_per_batch=1), out)
    land_in_order(requests, feed, "report_requests", "ts", 3, N_FILES)
    got = streams.request_monitor(streams.table_stream(spark, feed, "report_requests", files_per_batch=1), out)
    batch = (
        outcome_columns(requests)
        .groupBy(F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("window_start"), "outcome")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("hidden_http_error"), True)).alias("n_hidden_errors"))
    )
    assert rows_of(got, batch.columns) == rows_of(batch, batch.columns)
    assert "auth_header" not in got.columns


def test_watermarked_hours_never_exceed_batch_counts(spark, small_dir, tmp_path):
    events = Tables(spark, small_dir).usage_events
    feed, out = str(tmp_path / "feed"), str(tmp_path / "wm")
    land_in_order(events, feed, "usage_events", "received_at", 1, N_FILES)
    got = streams.watermarked_hourly(streams.table_stream(spark, feed, "usage_events", files_per_batch=1), out)
    assert got.count() > 0
    dedup = usage.usage_dedup(events).filter(F.col("ts").isNotNull())
    full = dedup.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"), "realm", "username").agg(
        F.count(F.lit(1)).alias("all_events")
    )
    cond = [got.window_start == full.window_start, got.realm.eqNullSafe(full.realm), got.username.eqNullSafe(full.username)]
    joined = got.join(full, cond, "left")
    assert joined.filter(F.col("all_events").isNull() | (F.col("n_events") > F.col("all_events"))).count() == 0
