"""Jobs that write tables: imports, refreshes, audits and the report delivery.

Each job has a core function taking an explicit output folder, and a
``(spark, base)`` form that writes under the session's shared checkpoint
folder (``spark.checkpoint.dir``), in a folder named for the job and the
input folder, so that a rerun over the same input replaces or resumes the
same tables.  Every job returns a lazy DataFrame read back from what it
wrote, so callers see exactly the stored result.

Writes replace whole tables (``mode("overwrite")``) or, for day-partitioned
audit tables, only the days they write (dynamic partition overwrite).
Counts of written rows are computed by Spark over the written files; no
table passes through the driver.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygate.functions.dn import dn_key
from tallygate.functions.text import decimal_total
from tallygate.operators import directory, usage
from tallygate.plans import tables
from tallygate.session import job_folder, stored_table
from tallygate.sources.account_folders import FORMATS, read_account_folders, write_account_folders
from tallygate.sources.tables import Tables, read_table


def output_folder(spark: SparkSession, job: str, base: str) -> str:
    """The folder one job writes for one input folder."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_folder(spark, job)}/{tag}"


def write_replace(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path``, replacing the whole table, and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_days(df: DataFrame, path: str, column: str = "day") -> DataFrame:
    """Write a day-partitioned table, replacing only the days present in ``df``, and return all stored rows.

    The schema is given, not inferred, so a table that has no rows yet can be read too.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def row_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(table_name, n_rows) of each written table, counted by Spark over its files."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ identity import
def latest_export_rows(exported_users: DataFrame) -> DataFrame:
    """Rows of the latest export date, exact repeats once."""
    day = F.to_date("exported_at")
    last = exported_users.agg(F.max(day).alias("last_day"))
    return exported_users.join(F.broadcast(last), day == F.col("last_day")).drop("last_day").dropDuplicates()


def import_identity(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Load realm exports with their declared schemas and write account, role, client and quarantine tables.

    A missing or mistyped input column raises before anything is written.
    Credential values are dropped from every written table.
    """
    realms = read_table(spark, base, "realms", strict=True)
    users = read_table(spark, base, "exported_users", strict=True)
    latest = latest_export_rows(users).drop("credentials")
    known = realms.select("realm").distinct()
    flagged = latest.join(known.withColumn("__known", F.lit(True)), "realm", "left").withColumn(
        "reason",
        F.when(F.col("__known").isNull(), "unknown_realm").when(F.trim("username") == "", "empty_username"),
    ).drop("__known")
    kept = flagged.filter(F.col("reason").isNull()).drop("reason")
    # One row per account: the greatest exported_at wins, then the least id.
    newest_first = Window.partitionBy("realm", "username").orderBy(F.col("exported_at").desc(), F.col("id").asc())
    accounts = kept.withColumn("__rank", F.row_number().over(newest_first)).filter("__rank = 1").drop("__rank")
    roles = realms.select("realm", F.explode("roles.realm.name").alias("role")).filter(F.col("role").isNotNull()).distinct()
    clients = realms.select("realm", F.explode("clients.clientId").alias("client_id")).filter(F.col("client_id").isNotNull()).distinct()
    quarantine = flagged.filter(F.col("reason").isNotNull())
    written = {
        "accounts": f"{out}/accounts",
        "roles": f"{out}/roles",
        "clients": f"{out}/clients",
        "quarantine": f"{out}/quarantine",
    }
    write_replace(accounts, written["accounts"])
    write_replace(roles, written["roles"])
    write_replace(clients, written["clients"])
    write_replace(quarantine, written["quarantine"])
    return row_counts(spark, written)


def identity_import(spark: SparkSession, base: str) -> DataFrame:
    return import_identity(spark, base, output_folder(spark, "identity_import", base))


# ----------------------------------------------------------- directory import
def import_directory(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Parse directory dumps and write entry, people, member and quarantine tables.

    Quarantined are change records and every record of a repeated entry
    other than the one kept (greatest file, then record number).  Only the
    entries table keeps attributes as parsed; people and members carry no
    password values.
    """
    d = directory.Directory(Tables(spark, base).ldif_lines)
    records = d.records.withColumn("dn_key", F.when(~F.col("is_change"), dn_key(F.col("dn"))))
    superseded = records.filter(~F.col("is_change")).join(
        d.kept.select("file", "record_no"), ["file", "record_no"], "left_anti"
    ).withColumn("reason", F.lit("superseded"))
    changes = records.filter("is_change").withColumn("reason", F.lit("change_record"))
    quarantine = changes.unionByName(superseded).select("file", "record_no", "dn", "dn_key", "reason")
    written = {
        "entries": f"{out}/entries",
        "people": f"{out}/people",
        "members": f"{out}/members",
        "quarantine": f"{out}/quarantine",
    }
    write_replace(d.entries(), written["entries"])
    write_replace(d.people(), written["people"])
    write_replace(d.group_rows(), written["members"])
    write_replace(quarantine, written["quarantine"])
    return row_counts(spark, written)


def directory_import(spark: SparkSession, base: str) -> DataFrame:
    return import_directory(spark, base, output_folder(spark, "directory_import", base))


# --------------------------------------------------------- entitlement table
def refresh_entitlement(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Rewrite the table of accounts entitled to usage reports, with the source of each grant."""
    path = f"{out}/entitlement"
    write_replace(tables.entitlement(spark, base), path)
    return spark.read.parquet(path)


def entitlement_refresh(spark: SparkSession, base: str) -> DataFrame:
    return refresh_entitlement(spark, base, output_folder(spark, "entitlement_refresh", base))


# ------------------------------------------------------- identity quality audit
def identity_findings(spark: SparkSession, base: str) -> DataFrame:
    """All identity data-quality findings as (finding, subject, detail); the dumps are parsed once."""
    d = directory.Directory(Tables(spark, base).ldif_lines)
    null = F.lit(None).cast("string")

    def rows(df: DataFrame, finding: str, subject, detail) -> DataFrame:
        return df.select(F.lit(finding).alias("finding"), subject.cast("string").alias("subject"), detail.cast("string").alias("detail"))

    parts = [
        rows(d.dangling_members(), "dangling_member", F.col("member_key"), F.col("group_key")),
        rows(d.naming_mismatch(), "naming_mismatch", F.col("dn_key"), null),
        rows(d.tree().filter(~F.col("parent_exists")), "absent_parent", F.col("dn_key"), F.col("parent_key")),
        rows(tables.user_roles(spark, base).filter(~F.col("role_defined")), "undefined_role",
             F.concat(F.col("realm"), F.lit("/"), F.col("username")), F.col("role")),
        rows(tables.shared_credentials(spark, base, d), "shared_password",
             F.concat(F.col("source"), F.lit(":"), F.col("username")), F.col("cluster_id")),
    ]
    diff = tables.role_group_diff(spark, base, d)
    parts.append(rows(diff.filter(F.col("status") == "role_only"), "role_without_group", F.col("name"), null))
    parts.append(rows(diff.filter(F.col("status") == "group_only"), "group_without_role", F.col("name"), null))
    parts.append(rows(tables.duplicate_accounts(spark, base), "duplicate_email",
                      F.concat(F.col("realm"), F.lit("/"), F.col("username")), F.col("email_norm")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_identity_quality(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the identity findings table, replacing the previous one."""
    path = f"{out}/findings"
    write_replace(identity_findings(spark, base), path)
    return spark.read.parquet(path)


def identity_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit_identity_quality(spark, base, output_folder(spark, "identity_quality_audit", base))


# ------------------------------------------------------------- request audit
REQUEST_AUDIT_COLUMNS = [
    "request_id", "ts", "day", "realm", "username", "client_id", "status",
    "outcome", "hidden_http_error", "decision", "redirect_ok", "origin_ok",
]


def request_audit_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per report request: outcome, authorization decision and allow-list checks, no token."""
    rr = Tables(spark, base).report_requests
    head = rr.select("request_id", "ts", F.to_date("ts").alias("day"), "realm", "username", "client_id", "status")
    outcome = tables.request_outcome(spark, base).select("request_id", "outcome", "hidden_http_error")
    decision = tables.request_authorization(spark, base).select("request_id", "decision")
    allow = tables.client_allowlist(spark, base).select("request_id", "redirect_ok", "origin_ok")
    return (
        head.join(outcome, "request_id", "left").join(decision, "request_id", "left").join(allow, "request_id", "left")
        .select(*REQUEST_AUDIT_COLUMNS)
    )


def write_request_audit(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the request audit partitioned by day; a rerun replaces only the days it writes."""
    path = f"{out}/request_audit"
    return write_days(request_audit_rows(spark, base), path)


def request_audit(spark: SparkSession, base: str) -> DataFrame:
    return write_request_audit(spark, base, output_folder(spark, "request_audit", base))


# ------------------------------------------------------------- web log audit
WEB_LOG_AUDIT_COLUMNS = [
    "request_id", "ts", "day", "method", "status", "path", "resolution", "served_path", "cors_ok", "unlisted_headers",
]


def web_log_audit_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per logged request: route resolution and CORS checks."""
    log = Tables(spark, base).access_log
    head = log.select("request_id", "ts", F.to_date("ts").alias("day"), "method", "status")
    route = tables.route_resolution(spark, base).select("request_id", "path", "resolution", "served_path")
    cors = tables.cors_check(spark, base).select("request_id", "cors_ok", "unlisted_headers")
    return head.join(route, "request_id", "left").join(cors, "request_id", "left").select(*WEB_LOG_AUDIT_COLUMNS)


def write_web_log_audit(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the access-log audit partitioned by day; a rerun replaces only the days it writes."""
    path = f"{out}/web_log_audit"
    return write_days(web_log_audit_rows(spark, base), path)


def web_log_audit(spark: SparkSession, base: str) -> DataFrame:
    return write_web_log_audit(spark, base, output_folder(spark, "web_log_audit", base))


# -------------------------------------------------------------- usage ingest
KEPT_COLUMNS = ["event_id", "day", *[c for c in usage.EVENT_COLUMNS if c != "event_id"]]


def ingest_usage(events: DataFrame, out: str, span_start=usage.SPAN_START, span_end=usage.SPAN_END) -> DataFrame:
    """Append the not yet written events of the feed to the kept and quarantine tables.

    Each run deduplicates what it reads (first delivery per event_id) and
    drops every event_id already written to either table by an earlier run,
    so runs over growing prefixes of the feed, or a rerun after a stop, never
    write an event twice.  Kept events go to a day-partitioned table, rejected
    ones to the quarantine table with their reason.
    """
    spark = events.sparkSession
    kept_path, quarantine_path = f"{out}/events", f"{out}/quarantine"
    seen = _written_ids(spark, [kept_path, quarantine_path])
    fresh = usage.usage_dedup(events).drop("n_deliveries")
    if seen is not None:
        fresh = fresh.join(seen, "event_id", "left_anti")
    checked = usage.with_ingest_checks(fresh, span_start, span_end)
    checked = checked.checkpoint()
    kept = checked.filter(F.col("reason").isNull()).select(*KEPT_COLUMNS)
    rejected = checked.filter(F.col("reason").isNotNull()).select(*usage.EVENT_COLUMNS, "reason")
    # Quarantine first: an event is only considered written once it is in a
    # table, and both appends are single Spark jobs that commit atomically.
    rejected.write.mode("append").parquet(quarantine_path)
    kept.write.mode("append").partitionBy("day").parquet(kept_path)
    return spark.read.schema(kept.schema).parquet(kept_path).select(*KEPT_COLUMNS)


def _written_ids(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    ids = None
    for p in paths:
        part = stored_table(spark, p)
        if part is not None:
            ids = part.select("event_id") if ids is None else ids.unionByName(part.select("event_id"))
    return ids


def usage_ingest(spark: SparkSession, base: str) -> DataFrame:
    return ingest_usage(Tables(spark, base).usage_events, output_folder(spark, "usage_ingest", base))


# ------------------------------------------------------ daily report delivery
REPORT_COLUMNS = ["realm", "username", "period_start", "event_type", "n_events", "total_value", "first_ts", "last_ts"]


def deliver_daily_reports(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Ingest events, refresh entitlement, write the daily report and one CSV folder per account.

    The per-account export is one partitioned CSV write, see ``sources.account_folders``.  A report row set per
    account is bounded (days times event types), so even an account holding most events yields a small file.
    """
    kept = ingest_usage(Tables(spark, base).usage_events, f"{out}/ingest")
    entitled = refresh_entitlement(spark, base, f"{out}/entitlement")
    report = write_replace(usage.usage_report(kept, entitled, "day").select(*REPORT_COLUMNS), f"{out}/report")
    write_account_folders(report, f"{out}/by_account", "csv")
    return report


def daily_usage_reports(spark: SparkSession, base: str) -> DataFrame:
    return deliver_daily_reports(spark, base, output_folder(spark, "daily_usage_reports", base))


def deliver_reports(report: DataFrame, out: str, formats: tuple[str, ...] = tuple(FORMATS)) -> DataFrame:
    """Deliver a usage report to one folder per account in each of ``formats``, and list what was delivered.

    The report is stored first, so all formats hold the same rows.  A later run replaces the delivery: accounts
    that are no longer in the report have no folder any more.  The list is read back from the delivered
    files: (format, realm, username, n_rows, n_events, total_value, first_ts, last_ts).
    """
    stored = write_replace(report.select(*REPORT_COLUMNS), f"{out}/report")
    lists = []
    for kind in formats:
        path = f"{out}/{kind}"
        write_account_folders(stored, path, kind)
        delivered = read_account_folders(report.sparkSession, path, kind, stored.schema)
        lists.append(delivered.groupBy(F.lit(kind).alias("format"), "realm", "username").agg(
            F.count("*").alias("n_rows"), F.sum("n_events").alias("n_events"), decimal_total(F.col("total_value")).alias("total_value"),
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        ))
    return reduce(DataFrame.unionByName, lists)


def report_export(spark: SparkSession, base: str) -> DataFrame:
    """The daily usage report of every entitled account, delivered as CSV, JSON and Parquet."""
    return deliver_reports(tables.usage_report(spark, base), output_folder(spark, "report_export", base))


# --------------------------------------------------- versioned account history
TRACKED = ["enabled", "email", "roles"]
HISTORY_COLUMNS = ["realm", "username", "valid_from", "valid_to", "is_current", *TRACKED]


def export_state(exported_users: DataFrame, export_date) -> DataFrame:
    """Tracked values of every account in the export of one date."""
    rows = exported_users.filter(F.to_date("exported_at") == F.lit(export_date)).dropDuplicates()
    newest_first = Window.partitionBy("realm", "username").orderBy(F.col("exported_at").desc(), F.col("id").asc())
    one = rows.withColumn("__rank", F.row_number().over(newest_first)).filter("__rank = 1")
    roles = F.array_sort(F.array_distinct(F.filter(F.coalesce("realmRoles", F.array().cast("array<string>")), lambda r: r.isNotNull())))
    return one.select("realm", "username", "enabled", "email", roles.alias("roles"))


def apply_export(history: DataFrame | None, state: DataFrame, export_date) -> DataFrame:
    """History after one export: close versions of absent or changed accounts, open new ones."""
    day = F.lit(export_date).cast("date")
    opened = state.select("realm", "username", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                          F.lit(True).alias("is_current"), *TRACKED)
    if history is None:
        return opened
    closed = history.filter(~F.col("is_current"))
    current = history.filter("is_current")
    j = current.alias("h").join(state.alias("s"), ["realm", "username"], "full")
    in_h, in_s = F.col("h.valid_from").isNotNull(), F.col("s.roles").isNotNull()
    same = F.col("h.enabled").eqNullSafe(F.col("s.enabled")) & F.col("h.email").eqNullSafe(F.col("s.email")) & (
        F.col("h.roles") == F.col("s.roles")
    )
    keep = j.filter(in_h & in_s & same).select(
        "realm", "username", "h.valid_from", "h.valid_to", "h.is_current", *[f"h.{c}" for c in TRACKED]
    )
    ended = j.filter(in_h & ~(in_s & same)).select(
        "realm", "username", "h.valid_from", day.alias("valid_to"), F.lit(False).alias("is_current"), *[f"h.{c}" for c in TRACKED]
    )
    started = j.filter(in_s & ~(in_h & same)).select(
        "realm", "username", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        *[f"s.{c}" for c in TRACKED],
    )
    return closed.unionByName(keep).unionByName(ended).unionByName(started)


def merge_identity_history(exported_users: DataFrame, out: str) -> DataFrame:
    """Apply every export not yet applied, in date order, to the versioned history at ``out``.

    Each applied export writes a new history version folder and then appends
    its date to a small log; a restart resumes after the last logged export,
    and an export whose date is not after it changes nothing.  Export dates
    are few (one per export), so the driver loops over them.
    """
    spark = exported_users.sparkSession
    log_path = f"{out}/applied"
    log = stored_table(spark, log_path)
    applied = [] if log is None else [r["export_date"] for r in log.orderBy("export_date").collect()]
    dates = [r["d"] for r in exported_users.select(F.to_date("exported_at").alias("d")).distinct().orderBy("d").collect()]
    history = spark.read.parquet(f"{out}/history/{applied[-1]}") if applied else None
    for d in dates:
        if applied and d <= applied[-1]:
            continue
        path = f"{out}/history/{d}"
        write_replace(apply_export(history, export_state(exported_users, d), d).select(*HISTORY_COLUMNS), path)
        spark.createDataFrame([(d,)], "export_date date").write.mode("append").parquet(log_path)
        applied.append(d)
        history = spark.read.parquet(path)
    if history is None:
        return spark.createDataFrame([], "realm string, username string, valid_from date, valid_to date, "
                                         "is_current boolean, enabled boolean, email string, roles array<string>")
    return history.select(*HISTORY_COLUMNS)


def identity_history_merge(spark: SparkSession, base: str) -> DataFrame:
    return merge_identity_history(Tables(spark, base).exported_users, output_folder(spark, "identity_history_merge", base))


# ------------------------------------------------ incrementally merged report
REPORT_KEY = ["realm", "username", "period_start", "event_type"]


def batch_bounds(events: DataFrame, grain: str = "week") -> list:
    """Greatest received_at of every received_at period of ``events``, in order (one batch each).

    The list has one entry per period (a few per month of feed), so it is
    collected to drive the batch loop.
    """
    start = F.date_trunc(grain, "received_at")
    per = events.groupBy(start.alias("b")).agg(F.max("received_at").alias("upto"))
    return [r["upto"] for r in per.orderBy("b").collect()]


def merge_report_batch(report: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Daily rows of all accounts (DECIMAL totals) after merging first deliveries ``fresh`` into ``report``."""
    ev = fresh.filter(F.col("ts").isNotNull())
    add = ev.groupBy("realm", "username", F.to_date("ts").alias("period_start"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.col("value").cast("decimal(18,2)")).alias("total"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    if report is None:
        return add
    touched = add.select("period_start").distinct()
    old = report.join(F.broadcast(touched), "period_start", "left_semi")
    return usage.merge_totals(old, add, REPORT_KEY)


def update_usage_report(events: DataFrame, entitled: DataFrame, out: str, grain: str = "week") -> DataFrame:
    """Consume the feed in batches of increasing received_at and merge each into the daily report.

    State under ``out``: the report partitioned by day (only days a batch
    touches are rewritten), the event ids counted per batch, and a log of
    committed batches with the greatest received_at each consumed.  A rerun
    takes only rows from the last committed received_at on, so it resumes
    where the previous run stopped, also inside a period; events of that very
    moment that are counted already are known by their id.  The stored totals
    cover all accounts, and ``entitled`` picks the rows to return: an account
    entitled later has its earlier usage too.  A batch cut off
    by a stop is replayed: its partition of counted ids is overwritten, and
    report days already stamped with its number are not merged twice.
    """
    spark = events.sparkSession
    report_path, seen_path, log_path = f"{out}/report", f"{out}/seen", f"{out}/committed"
    log = stored_table(spark, log_path)
    last = None if log is None else log.orderBy(F.col("batch").desc()).first()
    k, upto = (0, None) if last is None else (last["batch"] + 1, last["upto"])
    remaining = events if upto is None else events.filter(F.col("received_at") >= usage.wall_clock(upto))
    for hi in batch_bounds(remaining, grain):
        rows = events.filter(F.col("received_at") <= usage.wall_clock(hi))
        if upto is not None:
            rows = rows.filter(F.col("received_at") >= usage.wall_clock(upto))
        first = usage.usage_dedup(rows).drop("n_deliveries")
        seen = stored_table(spark, seen_path)
        if seen is not None:
            first = first.join(seen.filter(F.col("batch") < k).select("event_id"), "event_id", "left_anti")
        first = first.checkpoint()
        if hi == upto and first.isEmpty():
            continue
        first.select("event_id", F.lit(k).alias("batch")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(seen_path)
        stored, report = stored_table(spark, report_path), None
        if stored is not None:
            replayed = stored.filter(F.col("applied_batch") == k).select("period_start").distinct()
            report = stored.filter(F.col("applied_batch") < k).drop("applied_batch")
            first_days = first.filter(F.col("ts").isNotNull()).withColumn("period_start", F.to_date("ts"))
            first = first_days.join(replayed, "period_start", "left_anti").drop("period_start")
        merged = merge_report_batch(report, first).withColumn("applied_batch", F.lit(k)).checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period_start").parquet(report_path)
        spark.createDataFrame([(k, hi)], "batch int, upto timestamp_ntz").write.mode("append").parquet(log_path)
        k, upto = k + 1, hi
    stored = stored_table(spark, report_path)
    if stored is None:
        return spark.createDataFrame([], "realm string, username string, period_start date, event_type string, n_events bigint, "
                                         "total_value double, first_ts timestamp_ntz, last_ts timestamp_ntz")
    return stored.join(entitled.select("realm", "username"), ["realm", "username"], "left_semi").select(
        "realm", "username", "period_start", "event_type", "n_events",
        F.col("total").cast("double").alias("total_value"), "first_ts", "last_ts",
    )


def incremental_usage_report(spark: SparkSession, base: str) -> DataFrame:
    return update_usage_report(
        Tables(spark, base).usage_events, tables.report_entitlement(spark, base), output_folder(spark, "incremental_usage_report", base)
    )


def entitlement_usage_gap(spark: SparkSession, base: str) -> DataFrame:
    """Entitled accounts, from realms and directory, that use no reports, and users of reports that are not entitled."""
    return usage.entitlement_usage_gap(tables.kept_events(spark, base), entitlement_refresh(spark, base))
