"""Delivery of reports to account folders.  All accounts and events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallygate.plans import jobs
from tallygate.sources.account_folders import FORMATS, account_name, folder_name, read_account_folders, write_account_folders

SCHEMA = (
    "realm string, username string, period_start date, event_type string, n_events bigint, total_value double, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz"
)
NAMES = ["ann", "Ann", "ANN", " ann ", "007", "7", "a/b", "a\\b", "..", "", "ü 漢\n", "a=b%20", "!~%7E", '"q",', "~", "x" * 300, "x" * 301]
DAY, AT = dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 23, 59, 59, 999999)


def report(spark, names):
    rows = [("reports", n, DAY, t, i + 1, v, AT, AT) for i, n in enumerate(names) for t, v in (("view", 0.1), (None, None), ("", 0.2))]
    return spark.createDataFrame(rows, SCHEMA)


def folders(path):
    return {f for realm in os.listdir(path) if "=" in realm for f in os.listdir(f"{path}/{realm}") if "=" in f}


def test_folder_names_are_distinct_and_read_back(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string").select("name", folder_name(F.col("name")).alias("folder"))
    got = df.withColumn("back", account_name(F.col("folder"))).collect()
    assert len({r.folder.lower() for r in got}) == len(NAMES) and max(len(r.folder) for r in got) <= 200
    assert [r.back for r in got if len(r.name) < 200] == [n for n in NAMES if len(n) < 200]


@pytest.mark.parametrize("names", [NAMES])
def test_every_format_holds_the_report(spark, tmp_path, names):
    df = report(spark, names)
    listed = jobs.deliver_reports(df, str(tmp_path)).collect()
    assert len(listed) == len(FORMATS) * len(names)
    for kind in FORMATS:
        assert len(folders(tmp_path / kind)) == len(names)
        back = read_account_folders(spark, str(tmp_path / kind), kind, df.schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    for r in listed:
        n = names.index(r.username) + 1
        assert (r.realm, r.n_rows, r.n_events, r.total_value, r.first_ts, r.last_ts) == ("reports", 3, 3 * n, 0.3, AT, AT)


def test_a_rerun_leaves_no_stale_folder(spark, tmp_path):
    out = str(tmp_path)
    jobs.deliver_reports(report(spark, ["ann", "bob"]), out)
    jobs.deliver_reports(report(spark, ["bob"]), out)
    assert {len(folders(f"{out}/{kind}")) for kind in FORMATS} == {1}
    assert jobs.deliver_reports(report(spark, []), out).collect() == []
    assert {len(folders(f"{out}/{kind}")) for kind in FORMATS} == {0}


def test_listing_a_delivery_takes_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    df = report(spark, [f"account{i}" for i in range(max(40, 5 * cores))])
    write_account_folders(df, str(tmp_path), "parquet")
    spark.sparkContext.setJobGroup("listing", "read a delivery")
    try:
        read_account_folders(spark, str(tmp_path), "parquet", df.schema)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(stage).numTasks for job in status.getJobIdsForGroup("listing") for stage in status.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 4 * cores
