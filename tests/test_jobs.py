"""Jobs that write tables: their results, reruns and restarts after a stop."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallygate.operators import usage
from tallygate.plans import jobs, tables
from tallygate.sources.tables import Tables

from compare import sorted_rows


def micros(column: str):
    return F.unix_micros(F.col(column).cast("timestamp"))


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted_rows(df.collect(), columns)


def test_incremental_report_equals_batch_report(spark, small_dir, tmp_path):
    events = Tables(spark, small_dir).usage_events
    entitled = tables.report_entitlement(spark, small_dir)
    got = jobs.update_usage_report(events, entitled, str(tmp_path / "inc"))
    want = tables.usage_report(spark, small_dir)
    assert rows_of(got, want.columns) == rows_of(want)


def test_incremental_report_resumes_after_a_stop(spark, odd_dir, tmp_path):
    events = Tables(spark, odd_dir).usage_events
    entitled = tables.report_entitlement(spark, odd_dir)
    cut = events.agg(F.percentile_approx(micros("received_at"), 0.4)).first()[0]
    prefix = events.filter(micros("received_at") <= cut)
    out = str(tmp_path / "inc")
    jobs.update_usage_report(prefix, entitled, out)
    got = jobs.update_usage_report(events, entitled, out)
    again = jobs.update_usage_report(events, entitled, out)
    want = tables.usage_report(spark, odd_dir)
    assert rows_of(got, want.columns) == rows_of(want)
    assert rows_of(again, want.columns) == rows_of(want)


def test_ingest_in_runs_writes_each_event_once(spark, odd_dir, tmp_path):
    events = Tables(spark, odd_dir).usage_events
    cut = events.agg(F.percentile_approx(micros("received_at"), 0.5)).first()[0]
    out = str(tmp_path / "ingest")
    jobs.ingest_usage(events.filter(micros("received_at") <= cut), out)
    jobs.ingest_usage(events, out)
    kept = jobs.ingest_usage(events, out)
    quarantine = spark.read.parquet(out + "/quarantine")
    assert kept.count() == kept.select("event_id").distinct().count()
    assert kept.join(quarantine, "event_id", "left_semi").count() == 0
    total = kept.count() + quarantine.count()
    assert total == events.select("event_id").distinct().count()
    want = usage.kept_events(events)
    assert rows_of(kept, want.columns) == rows_of(want)


def test_entitlement_table_holds_every_realm_grant(spark, small_dir, tmp_path):
    ent = jobs.refresh_entitlement(spark, small_dir, str(tmp_path / "ent"))
    realm = tables.report_entitlement(spark, small_dir).select("realm", "username")
    assert realm.join(ent.filter("via_realm"), ["realm", "username"], "left_anti").count() == 0
    first = rows_of(ent)
    again = jobs.refresh_entitlement(spark, small_dir, str(tmp_path / "ent"))
    assert rows_of(again) == first


def test_request_audit_keeps_every_request_and_no_token(spark, small_dir, tmp_path):
    out = str(tmp_path / "audit")
    audit = jobs.write_request_audit(spark, small_dir, out)
    n = Tables(spark, small_dir).report_requests.count()
    assert audit.count() == n
    assert "auth_header" not in audit.columns
    # A rerun over a single day replaces that day and leaves the others.
    one_day = audit.select("day").where("day IS NOT NULL").orderBy("day").first()["day"]
    jobs.write_days(jobs.request_audit_rows(spark, small_dir).filter(F.col("day") == F.lit(one_day)), out + "/request_audit")
    assert spark.read.parquet(out + "/request_audit").count() == n


def test_web_log_audit_keeps_every_request(spark, small_dir, tmp_path):
    audit = jobs.write_web_log_audit(spark, small_dir, str(tmp_path / "web"))
    assert audit.count() == Tables(spark, small_dir).access_log.count()


def test_daily_reports_and_account_folders(spark, small_dir, tmp_path):
    out = str(tmp_path / "daily")
    report = jobs.deliver_daily_reports(spark, small_dir, out)
    kept = usage.kept_events(Tables(spark, small_dir).usage_events)
    want = usage.usage_report(kept, tables.entitlement(spark, small_dir), "day")
    assert rows_of(report, want.columns) == rows_of(want)
    folders = [d for d in os.listdir(out + "/by_account") if d.startswith("account_realm=")]
    accounts = report.select("realm", "username").distinct().count()
    assert sum(len(os.listdir(os.path.join(out, "by_account", d))) for d in folders) == accounts
    csv = spark.read.option("header", True).csv(out + "/by_account")
    assert csv.count() == report.count()
    sample = csv.select("first_ts").first()[0]
    assert len(sample.split(".")[-1]) == 6


def brute_force_history(rows):
    """Versions per account from plain Python over the export rows."""
    exports = {}
    def key(x):
        return tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in sorted(x.items()))

    for r in {key(x): x for x in rows}.values():
        exports.setdefault(r["exported_at"].date(), []).append(r)
    history, current = [], {}
    for day in sorted(exports):
        chosen = {}
        for r in sorted(exports[day], key=lambda r: (r["exported_at"], [-ord(c) for c in r["id"]])):
            chosen[(r["realm"], r["username"])] = r
        state = {}
        for key, r in chosen.items():
            roles = tuple(sorted({x for x in (r["realmRoles"] or []) if x is not None}))
            state[key] = (r["enabled"], r["email"], roles)
        for key, version in list(current.items()):
            if state.get(key) != version["values"]:
                version["valid_to"] = day
                history.append(version)
                del current[key]
        for key, values in state.items():
            if key not in current:
                current[key] = {"key": key, "valid_from": day, "valid_to": None, "values": values}
    history.extend(current.values())
    return sorted(
        (v["key"][0], v["key"][1], v["valid_from"], v["valid_to"], v["valid_to"] is None, *v["values"]) for v in history
    )


def test_history_merge_matches_brute_force(spark, odd_dir, tmp_path):
    users = Tables(spark, odd_dir).exported_users
    out = str(tmp_path / "hist")
    got = jobs.merge_identity_history(users, out)
    got_rows = sorted(
        (r.realm, r.username, r.valid_from, r.valid_to, r.is_current, r.enabled, r.email, tuple(r.roles)) for r in got.collect()
    )
    want = brute_force_history([r.asDict() for r in users.select("id", "realm", "username", "enabled", "email", "realmRoles",
                                                                 "exported_at").collect()])
    assert got_rows == want
    again = jobs.merge_identity_history(users, out)
    assert again.count() == len(want)


def test_imports_report_written_rows(spark, small_dir, tmp_path):
    ident = {r.table_name: r.n_rows for r in jobs.import_identity(spark, small_dir, str(tmp_path / "id")).collect()}
    assert set(ident) == {"accounts", "roles", "clients", "quarantine"}
    accounts = spark.read.parquet(str(tmp_path / "id" / "accounts"))
    assert "credentials" not in accounts.columns
    assert accounts.count() == accounts.select("realm", "username").distinct().count() == ident["accounts"]
    again = {r.table_name: r.n_rows for r in jobs.import_identity(spark, small_dir, str(tmp_path / "id")).collect()}
    assert again == ident
    direc = {r.table_name: r.n_rows for r in jobs.import_directory(spark, small_dir, str(tmp_path / "dir")).collect()}
    assert direc["entries"] == tables.directory_entries(spark, small_dir).count()
    assert direc["people"] == tables.directory_people(spark, small_dir).count()


def test_identity_findings_are_secret_free(spark, small_dir, tmp_path):
    findings = jobs.audit_identity_quality(spark, small_dir, str(tmp_path / "q"))
    kinds = {r.finding for r in findings.select("finding").distinct().collect()}
    assert kinds <= {"dangling_member", "naming_mismatch", "absent_parent", "undefined_role", "shared_password",
                     "role_without_group", "group_without_role", "duplicate_email"}
    secrets = Tables(spark, small_dir).exported_users.select(F.explode("credentials.value").alias("v")).where("v IS NOT NULL")
    assert findings.join(secrets, findings.detail == secrets.v, "left_semi").count() == 0
    assert findings.join(secrets, findings.subject == secrets.v, "left_semi").count() == 0


def test_incremental_batch_bounds_are_ordered(spark, small_dir):
    bounds = jobs.batch_bounds(Tables(spark, small_dir).usage_events)
    assert bounds == sorted(bounds) and all(isinstance(b, dt.datetime) for b in bounds)
