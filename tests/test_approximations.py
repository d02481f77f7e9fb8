"""Approximate and sampled results stay within their bounds of the exact ones."""

from __future__ import annotations

from collections import Counter

import pytest
from tallygate.plans import tables

from compare import duck


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def kept(spark, base):
    return tables.kept_events(spark, base).toPandas()


def assert_ranks(values, found, shares, tolerance=0.01):
    """Each found value occurs, and its rank is near the wanted share."""
    n = len(values)
    for value, share in zip(found, shares):
        below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
        assert below < up_to and below - tolerance * n - 1 <= share * n <= up_to + tolerance * n + 1


def test_daily_active_users(spark, base, kept):
    exact = kept.groupby(["realm", "day"], dropna=False)["username"].agg(["size", "nunique"])
    got = tables.approx_daily_active_users(spark, base).toPandas()
    assert len(got) == len(exact)
    joined = got.merge(exact.reset_index(), on=["realm", "day"])
    assert len(joined) == len(got) and (joined["n_events"] == joined["size"]).all()
    assert ((joined["approx_accounts"] - joined["nunique"]).abs() <= 0.05 * joined["nunique"]).all()


def test_value_quantiles(spark, base, kept):
    values = kept.dropna(subset="value").groupby(["event_type", kept["ts"].dt.strftime("%Y-%m-01")])["value"].agg(list).to_dict()
    got = tables.approx_value_quantiles(spark, base).collect()
    assert {(r.event_type, str(r.month)) for r in got} == set(values)
    for r in got:
        group = values[r.event_type, str(r.month)]
        assert r.n == len(group)
        assert_ranks(group, (r.p50, r.p90, r.p99), (0.5, 0.9, 0.99))


def test_request_latency(spark, base):
    rows = duck(base).execute(
        "SELECT CAST(ts AS DATE), client_id, list(duration_ms) FROM report_requests WHERE duration_ms IS NOT NULL GROUP BY ALL").fetchall()
    want = {(day, client): values for day, client, values in rows}
    got = tables.request_latency_quantiles(spark, base).collect()
    assert {(r.day, r.client_id): r.n for r in got} == {k: len(v) for k, v in want.items()}
    for r in got:
        assert_ranks(want[r.day, r.client_id], (r.p50, r.p95, r.p99), (0.5, 0.95, 0.99))


def test_distinct_visitors(spark, base):
    want = duck(base).execute("SELECT CAST(ts AS DATE), count(*), count(DISTINCT remote_addr) FROM access_log GROUP BY ALL").fetchall()
    got = {r.day: r for r in tables.approx_distinct_visitors(spark, base).collect()}
    assert len(got) == len(want)
    for day, hits, addresses in want:
        assert got[day].n_hits == hits and abs(got[day].approx_addresses - addresses) <= 0.05 * addresses


def test_sample(spark, base):
    first, again, other = (tables.stratified_event_sample(spark, base, seed).toPandas() for seed in (1, 1, 2))
    events = tables.usage_dedup(spark, base).toPandas()
    assert set(first["event_id"]) == set(again["event_id"]) != set(other["event_id"])
    assert first["event_id"].is_unique and len(first) < 0.05 * len(events) + 30
    assert set(first["event_type"].fillna("-")) == set(events["event_type"].fillna("-"))
    assert len(first.merge(events, on=list(first.columns))) == len(first)


def test_heavy_users(spark, base):
    events = [(r.realm, r.username) for r in tables.usage_dedup(spark, base).select("realm", "username").collect() if r.username is not None]
    exact, got = Counter(events), {(r.realm, r.username): r.est_events for r in tables.approx_heavy_users(spark, base).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * len(events)} <= set(got)
    assert all(exact[k] >= 0.005 * len(events) and abs(exact[k] - v) <= 0.001 * len(events) for k, v in got.items())
