"""Cases in which rows were once lost or stored state was overwritten."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from tallygate.functions.ranking import global_row_number
from tallygate.operators import access, directory, usage
from tallygate.plans import jobs, tables
from tallygate.session import stored_table
from tallygate.sources.tables import declared_schema
from tallygate.streaming import streams


def events(spark, rows):
    """Usage events from (event_id, ts, received_at, realm, username, event_type, value)."""
    full = [(i, ts, at, realm, user, "web", "s", kind, value, None) for i, ts, at, realm, user, kind, value in rows]
    return spark.createDataFrame(full, declared_schema("usage_events"))


def test_closure_and_components_follow_a_chain_to_its_end(spark):
    n = 7
    rows = [(f"g{i}", f"G{i}", f"g{i + 1}" if i < n else "p") for i in range(n + 1)]
    people = spark.createDataFrame([("p", "ann")], "dn_key string, uid string")
    closure = directory.nested_group_closure(spark.createDataFrame(rows, "group_key string, group_name string, member_key string"), people)
    assert {(r.group_key, r.depth) for r in closure.collect()} == {(f"g{i}", n + 1 - i) for i in range(n + 1)}
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(n)], "a string, b string")
    assert {r.label for r in access.connected_components(edges).collect()} == {"n0"}


@pytest.mark.parametrize("shuffled", [False, True])
def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch, shuffled):
    names = [f"n{i:04}" for i in range(1000)]
    if shuffled:
        random.Random(1).shuffle(names)
    rounds, relabel = [], access._relabel
    monkeypatch.setattr(access, "_relabel", lambda *args: rounds.append(1) or relabel(*args))
    edges = spark.createDataFrame([*zip(names, names[1:]), ("x", "y"), ("z", "z")], "a string, b string")
    got = {r.node: r.label for r in access.connected_components(edges).collect()}
    assert got == dict.fromkeys(names, "n0000") | {"x": "x", "y": "x", "z": "z"}
    assert len(rounds) <= 15


def test_ranks_are_gapless_over_many_partitions(spark):
    rows = spark.range(60_000).select((F.col("id") % 900).alias("hits"), F.concat(F.lit("x" * 60), "id").alias("path"))
    ranked = global_row_number(rows.repartition(23), [F.col("hits").desc(), F.col("path")], "rank").toPandas()
    assert sorted(ranked["rank"]) == list(range(1, 60_001))
    assert ranked.sort_values("rank")[["hits", "path"]].apply(lambda r: (-r.hits, r.path), axis=1).is_monotonic_increasing


def test_incremental_report_in_another_time_zone_and_for_late_entitlement(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        at = [dt.datetime(2024, 1, 5, 8, 30), dt.datetime(2024, 1, 20, 9, 0, 0, 123456)]
        feed = events(spark, [(1, at[0], at[0], "r", "ann", "login", 1.0), (2, at[1], at[1], "r", "bob", "login", 2.0)])
        more = feed.union(events(spark, [(3, at[1], at[1], "r", "ann", "login", 4.0)]))
        accounts = spark.createDataFrame([("r", "ann"), ("r", "bob")], "realm string, username string")
        out = str(tmp_path / "inc")
        first = jobs.update_usage_report(feed, accounts.where("username = 'ann'"), out)
        assert [(r.username, r.total_value) for r in first.collect()] == [("ann", 1.0)]
        both = jobs.update_usage_report(more, accounts, out)
        assert sorted((r.username, r.total_value) for r in both.collect()) == [("ann", 1.0), ("ann", 4.0), ("bob", 2.0)]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_an_event_from_the_future_does_not_close_the_stream(spark, tmp_path):
    feed = tmp_path / "usage_events.parquet"
    start = dt.datetime(2024, 1, 5)
    rows = [(i, start + dt.timedelta(hours=i), start + dt.timedelta(hours=i), "r", "ann", "login", 1.0) for i in range(12)]
    rows[1] = (1, dt.datetime(2031, 1, 1), rows[1][2], "r", "ann", "login", 1.0)
    for part, at in enumerate(range(0, 12, 3)):
        events(spark, rows[at : at + 3]).coalesce(1).write.mode("append").parquet(str(feed))
        for name in os.listdir(feed):
            if name.endswith(".parquet") and not name.startswith("done"):
                os.rename(feed / name, feed / f"done-{part}.parquet")
                os.utime(feed / f"done-{part}.parquet", (part + 1, part + 1))
    stream = streams.table_stream(spark, str(tmp_path), "usage_events", files_per_batch=1)
    got = streams.watermarked_hourly(stream, str(tmp_path / "out"))
    assert got.agg(F.sum("n_events")).first()[0] >= 8


def test_unreadable_state_fails_instead_of_starting_over(spark, tmp_path):
    assert stored_table(spark, str(tmp_path / "missing")) is None
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        stored_table(spark, str(broken)).count()


def test_usage_queries_leave_props_unread(spark, small_dir):
    for query in (tables.usage_rollup, tables.user_sessions, tables.report_funnel, tables.late_event_report, tables.approx_heavy_users):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "props" not in plan, query.__name__


def test_client_usage_and_entitlement_gap(spark):
    day = dt.datetime(2024, 1, 5, 8)
    kept = usage.kept_events(events(spark, [
        (1, day, day, "r", "ann", "report_view", 1.0), (2, day, day, None, "bob", "export_csv", 2.0), (3, day, day, "r", "cat", "export_csv", None)]))
    realms = spark.createDataFrame([("r", [("web",), ("web",)])], "realm string, clients array<struct<clientId string>>")
    assert {tuple(r)[1:] for r in usage.client_daily_usage(kept, realms).collect()} == {("r", "web", 2, 2, 1.0, True), (None, "web", 1, 1, 2.0, False)}
    entitled = spark.createDataFrame([("r", "ann"), ("r", "cat"), ("r", "dan")], "realm string, username string")
    assert {tuple(r)[:4] for r in usage.entitlement_usage_gap(kept, entitled).collect()} == {
        (None, "bob", "used_unentitled", 1), ("r", "cat", "entitled_unused", 1), ("r", "dan", "entitled_unused", 0)}


def test_sessions_take_few_shuffles(spark, small_dir):
    plan = tables.user_sessions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange hashpartitioning") <= 4


def test_report_funnel_joins_parts_of_a_session(spark):
    """A session over several stretches of the gap's length; a gap of exactly 30 minutes continues it."""
    at = lambda minute: dt.datetime(2024, 1, 5, 8) + dt.timedelta(minutes=minute)
    rows = [(1, at(0), at(0), None, "ann", "report_view", None), (2, at(30), at(30), None, "ann", "login", None),
            (3, at(59), at(59), None, "ann", "export_csv", None), (4, at(90), at(90), None, "ann", "report_download", None),
            (5, at(0), at(0), "r", "ann", "export_csv", None), (6, at(1), at(1), "r", "ann", "report_view", None)]
    kept = usage.kept_events(events(spark, rows))
    assert [tuple(r)[1:] for r in usage.report_funnel(kept).collect()] == [(3, 2, 0, 1, 0.0)]


def test_usage_spike_after_four_quiet_weeks(spark):
    day = lambda d: dt.datetime(2024, 1, 1, 8) + dt.timedelta(days=d)
    counts = {**{d: 1 for d in range(28)}, 28: 25, 29: 19}  # 19 events are too few for a spike
    rows = [(100 * d + i, day(d), day(d), None, "ann", "login", None) for d, n in counts.items() for i in range(n)]
    got = usage.usage_spikes(usage.kept_events(events(spark, rows))).collect()
    assert [(r.day, r.n_events, r.mean_28d, r.std_28d) for r in got] == [(day(28).date(), 25, 1.0, 0.0)]
