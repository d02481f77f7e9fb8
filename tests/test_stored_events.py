"""Erasure and monthly statements on a stored event table: restarts, untouched files, unchanged totals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallygate.operators import access, usage
from tallygate.operators.statements import MONTHLY_STATEMENTS_SQL
from tallygate.plans import jobs, stored_events
from tallygate.sources.tables import Tables

from compare import assert_same, duck


class Stopped(Exception):
    pass


def rows(df):
    return sorted(map(repr, df.collect()))


def files(folder):
    return {f"{d}/{n}": os.stat(f"{d}/{n}").st_mtime_ns for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


@pytest.fixture(scope="module")
def deleted(spark, odd_dir):
    """Accounts that left, and one that sends many events."""
    gone = access.deleted_accounts(Tables(spark, odd_dir).exported_users)
    busy = Tables(spark, odd_dir).usage_events.where("username = 'svc-report-sync'").select("realm", "username").limit(1)
    return gone.union(busy).distinct().checkpoint()


def expected(spark, odd_dir, deleted):
    names = {tuple(r) for r in deleted.collect()}
    blank = lambda r: r | {c: None for c in stored_events.PERSONAL} if (r["realm"], r["username"]) in names else r
    events = Tables(spark, odd_dir).usage_events
    kept, bad = usage.kept_events(events).select(*jobs.KEPT_COLUMNS), usage.quarantined_events(events)
    return [sorted(repr(sorted(blank(r.asDict()).items())) for r in df.collect()) for df in (kept, bad)]


def stored(spark, store):
    tables = (spark.read.parquet(f"{store}/{name}") for name in ("events", "quarantine"))
    return [sorted(repr(sorted(r.asDict().items())) for r in df.collect()) for df in tables]


def test_deleted_accounts(spark):
    users = [("r", "ann", "2024-01-02"), ("r", "ann", "2024-02-01"), ("r", "bob", "2024-01-02"), ("s", "ann", "2024-01-02"), ("r", "Ann", "2024-02-01")]
    df = spark.createDataFrame(users, "realm string, username string, at string").select("realm", "username", F.to_timestamp_ntz("at").alias("exported_at"))
    assert sorted(map(tuple, access.deleted_accounts(df).collect())) == [("r", "bob"), ("s", "ann")]


@pytest.mark.parametrize("stop_in", [None, "write_days", "write_replace", "_log"])
def test_erasure_survives_a_stop(spark, odd_dir, tmp_path, monkeypatch, deleted, stop_in):
    """Whatever step is cut off, the next run gives the same tables."""
    store = str(tmp_path)
    jobs.ingest_usage(Tables(spark, odd_dir).usage_events, store)
    if stop_in:
        def stop(*args):
            if stop_in == "write_days":
                # The first of the new days is in place when the run stops, another one is already gone.
                day = args[0].select("day").distinct().orderBy("day").limit(2).collect()
                jobs.write_days(args[0].where(F.col("day") == day[0].day), args[1])
                os.rename(f"{store}/events/day={day[1].day}", f"{tmp_path}-lost-day")
            raise Stopped

        with monkeypatch.context() as patched:
            patched.setattr(stored_events, stop_in, stop)
            with pytest.raises(Stopped):
                stored_events.erase_accounts(spark, store, deleted)
    stored_events.erase_accounts(spark, store, deleted)
    assert stored(spark, store) == expected(spark, odd_dir, deleted)
    before = files(store)
    stored_events.erase_accounts(spark, store, deleted)
    assert files(store) == before
    assert sum(spark.read.parquet(f"{store}/erasure/{name}").count() for name in ("events", "quarantine")
               if os.path.exists(f"{store}/erasure/{name}")) == 0


def test_only_touched_days_are_rewritten(spark, odd_dir, tmp_path):
    store = str(tmp_path)
    kept = jobs.ingest_usage(Tables(spark, odd_dir).usage_events, store)
    one = kept.where("realm IS NOT NULL").groupBy("realm", "username").agg(F.collect_set("day").alias("days")).orderBy(F.size("days"), "realm", "username").first()
    before = files(f"{store}/events")
    stored_events.erase_accounts(spark, store, spark.createDataFrame([(one.realm, one.username)], "realm string, username string"))
    changed = {p.split("day=")[1][:10] for p, _ in before.items() ^ files(f"{store}/events").items()}
    assert changed == {str(d) for d in one.days}


def test_statements(spark, odd_dir, tmp_path):
    """Run over growing parts of the feed, a statement is final once its month has ended."""
    feed, store = Tables(spark, odd_dir).usage_events, str(tmp_path)
    for month in (2, 3):
        part = feed.where(F.col("received_at") < usage.wall_clock(f"2024-0{month}-20"))
        jobs.ingest_usage(part, store)
        stored_events.update_statements(stored_events.stored_events(spark, store), f"{store}/statements")
    ended = files(f"{store}/statements/statement_month=2024-01-01") | files(f"{store}/statements/statement_month=2024-02-01")
    jobs.ingest_usage(feed, store)
    got = stored_events.update_statements(stored_events.stored_events(spark, store), f"{store}/statements")
    assert ended and ended.items() <= files(f"{store}/statements").items()
    kept = str(tmp_path / "kept.parquet")
    usage.kept_events(feed).write.parquet(kept)
    con = duck(odd_dir)
    con.execute(f"CREATE VIEW kept_events AS SELECT * FROM read_parquet('{kept}/*.parquet')")
    assert_same(got, con, MONTHLY_STATEMENTS_SQL)
