"""Usage events: delivery dedup, validation, reports and activity analytics.

The feed is at-least-once: an event may arrive several times.  Every
operator here starts from one row per ``event_id`` (its first delivery),
and from the validated ("kept") events where the analysis needs clean
types and timestamps.  Aggregations are written so that Spark can combine
partially before shuffling; per-account sequences use the bucketed helpers
in ``functions`` so that a service account sending a large share of all
events is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.sessions import session_parts
from tallygate.functions.text import decimal_total
from tallygate.operators.identity import LATEST_ACCOUNTS_SQL

# Event types the product emits, as normalised (trimmed, lower-cased) names.
EVENT_TYPES = ["report_view", "report_download", "filter_change", "export_csv", "login", "api_call", "error"]
# The span the feed covers; events outside it are quarantined on ingest.
SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2024, 4, 1)

EVENT_COLUMNS = ["event_id", "ts", "received_at", "realm", "username", "client_id", "session_id", "event_type", "value", "props"]
ACCOUNT = ["realm", "username"]
SESSION_GAP_SECONDS = 30 * 60


def usage_dedup(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: its first delivery (least received_at) and the delivery count.

    ``columns`` limits the carried columns to what the caller needs: the
    first delivery is picked as one struct, which the optimizer cannot
    prune, so naming the columns keeps wide ones such as ``props`` out of
    the scan and the shuffle.
    """
    carried = [c for c in (columns or EVENT_COLUMNS) if c != "event_id"]
    first = events.groupBy("event_id").agg(
        F.min_by(F.struct(*carried), "received_at").alias("e"),
        F.count(F.lit(1)).cast("int").alias("n_deliveries"),
    )
    return first.select("event_id", *[F.col(f"e.{c}").alias(c) for c in carried], "n_deliveries")


def with_ingest_checks(dedup: DataFrame, span_start=SPAN_START, span_end=SPAN_END) -> DataFrame:
    """Add ``reason`` (NULL when the event is kept), normalised ``event_type`` and ``day``."""
    norm = F.lower(F.trim("event_type"))
    start = F.lit(span_start).cast("timestamp_ntz")
    end = F.lit(span_end).cast("timestamp_ntz")
    reason = (
        F.when(F.col("ts").isNull(), "no_ts")
        .when((F.col("ts") < start) | (F.col("ts") >= end), "out_of_span")
        .when(F.col("username").isNull(), "no_user")
        .when(norm.isNull() | ~norm.isin(*EVENT_TYPES), "bad_type")
    )
    return dedup.withColumn("reason", reason).withColumn(
        "event_type", F.when(F.col("reason").isNull(), norm).otherwise(F.col("event_type"))
    ).withColumn("day", F.to_date("ts"))


def wall_clock(moment) -> Column:
    """A date or datetime as TIMESTAMP_NTZ; as text, since a datetime literal is shifted by the process's time zone."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def kept_events(
    events: DataFrame, span_start=SPAN_START, span_end=SPAN_END, columns: list[str] | None = None
) -> DataFrame:
    """Validated events, one per event_id, with normalised event_type and day.

    ``columns`` names what the caller needs, as in ``usage_dedup``; it must include those the checks read: ts,
    username and event_type.
    """
    columns = [c for c in columns or EVENT_COLUMNS if c != "event_id"]
    checked = with_ingest_checks(usage_dedup(events, columns), span_start, span_end)
    return checked.filter(F.col("reason").isNull()).select("event_id", "day", *columns)


def quarantined_events(events: DataFrame, span_start=SPAN_START, span_end=SPAN_END) -> DataFrame:
    """Rejected events with their first failing reason, type as received."""
    checked = with_ingest_checks(usage_dedup(events), span_start, span_end)
    return checked.filter(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")


def period_start(ts_col: str, grain: str):
    if grain not in ("day", "week", "month"):
        raise ValueError(f"grain must be day, week or month, not {grain!r}")
    return F.to_date(F.date_trunc(grain, F.col(ts_col)))


def usage_report(dedup: DataFrame, entitled: DataFrame, grain: str = "day", start=None, end=None) -> DataFrame:
    """Per entitled account, period and event type: count, total value, first and last time.

    ``dedup`` is one row per event (see ``usage_dedup``).  The range
    ``[start, end)`` filters raw ``ts`` before truncation.
    """
    ev = dedup.filter(F.col("ts").isNotNull())
    if start is not None:
        ev = ev.filter(F.col("ts") >= wall_clock(start))
    if end is not None:
        ev = ev.filter(F.col("ts") < wall_clock(end))
    ev = ev.join(entitled.select(*ACCOUNT), ACCOUNT, "left_semi")
    return (
        ev.groupBy("realm", "username", period_start("ts", grain).alias("period_start"), "event_type")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            decimal_total(F.col("value")).alias("total_value"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def usage_rollup(kept: DataFrame) -> DataFrame:
    """Totals by (realm, event_type, month), (realm, month), (month) and overall."""
    k = kept.withColumn("month", F.to_date(F.date_trunc("month", "ts")))
    r = k.rollup("month", "realm", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), decimal_total(F.col("value")).alias("total_value"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return r.select(level.cast("int").alias("level"), "realm", "event_type", "month", "n_events", "total_value")


def top_users_monthly(kept: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the highest total value per (realm, month)."""
    per = kept.groupBy("realm", F.to_date(F.date_trunc("month", "ts")).alias("month"), "username").agg(
        decimal_total(F.coalesce(F.col("value"), F.lit(0.0))).alias("total_value"), F.count(F.lit(1)).alias("n_events")
    )
    w = Window.partitionBy("realm", "month").orderBy(F.col("total_value").desc(), F.col("n_events").desc(), F.col("username").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("realm", "month", F.col("rank").cast("int").alias("rank"), "username", "total_value", "n_events")
    )


def user_sessions(kept: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per account session (30-minute inactivity gaps by default)."""
    parts = session_parts(
        kept, ACCOUNT, "ts", gap_seconds,
        F.count(F.lit(1)).alias("n_events"),
        F.collect_set("event_type").alias("types"),
        F.sum(F.col("value").cast("decimal(18,2)")).alias("total"),
    )
    return parts.groupBy(*ACCOUNT, "session_start").agg(
        F.max("last_ts").alias("session_end"),
        F.sum("n_events").alias("n_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("types")))).cast("long").alias("n_types"),
        F.sum("total").cast("double").alias("total_value"),
    )


def report_funnel(kept: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per day of session start: sessions, viewing sessions, and those downloading or exporting after a view."""

    def mark(kind: str) -> Column:
        return F.when(F.col("event_type") == kind, F.struct("ts", "event_id"))

    parts = session_parts(
        kept, ACCOUNT, "ts", gap_seconds,
        F.min(mark("report_view")).alias("first_view"),
        F.max(mark("report_download")).alias("last_download"),
        F.max(mark("export_csv")).alias("last_export"),
    )
    per = parts.groupBy(*ACCOUNT, "session_start").agg(
        F.min("first_view").alias("first_view"),
        F.max("last_download").alias("last_download"),
        F.max("last_export").alias("last_export"),
    )
    viewing = F.col("first_view").isNotNull()
    return (
        per.groupBy(F.to_date("session_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.sum(viewing.cast("long")).alias("n_viewing"),
            F.sum((viewing & (F.col("last_download") > F.col("first_view"))).cast("long")).alias("n_downloading"),
            F.sum((viewing & (F.col("last_export") > F.col("first_view"))).cast("long")).alias("n_exporting"),
        )
        .withColumn("n_downloading", F.coalesce("n_downloading", F.lit(0)))
        .withColumn("n_exporting", F.coalesce("n_exporting", F.lit(0)))
        .withColumn(
            "download_rate", F.when(F.col("n_viewing") > 0, F.col("n_downloading") / F.col("n_viewing"))
        )
    )


def daily_active_users(kept: DataFrame, first_day=SPAN_START, last_day=dt.date(2024, 3, 31)) -> DataFrame:
    """Exact daily, 7-day and 30-day active accounts per realm for every day of the span.

    Each active (account, day) covers the days until just before the
    account's next active day, capped at the window length.  Those intervals
    are disjoint per account, so the number of active accounts on a day is a
    running sum of interval starts minus ends: no per-day expansion of
    events and no distinct count over sliding windows.
    """
    widths = {"dau": 1, "wau": 7, "mau": 30}
    days = kept.select("realm", "username", "day").distinct()
    nxt = Window.partitionBy(*ACCOUNT).orderBy("day")
    days = days.withColumn("next_day", F.lead("day").over(nxt))

    def change(day: Column, by: dict[str, int]) -> Column:
        return F.struct(day.alias("d"), *[F.lit(by.get(m, 0)).alias(m) for m in widths])

    end = lambda width: F.least(F.date_add("day", width), F.col("next_day"))
    changes = [change(F.col("day"), dict.fromkeys(widths, 1)), *[change(end(width), {m: -1}) for m, width in widths.items()]]
    per_day = days.select("realm", F.inline(F.array(*changes))).groupBy("realm", "d").agg(*[F.sum(m).alias(m) for m in widths])
    grid = per_day.select("realm").distinct().select(
        "realm", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    )
    per_day = per_day.withColumnRenamed("realm", "r")
    joined = grid.join(per_day, F.col("realm").eqNullSafe(F.col("r")) & (F.col("day") == F.col("d")), "left").select(
        "realm", "day", *[F.coalesce(m, F.lit(0)).alias(m) for m in widths]
    )
    running = Window.partitionBy("realm").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select("realm", "day", *[F.sum(m).over(running).cast("long").alias(m) for m in widths])


def retention_cohorts(kept: DataFrame) -> DataFrame:
    """Of the accounts first active in a week, how many are active in each later week."""
    weeks = kept.select(*ACCOUNT, F.to_date(F.date_trunc("week", "ts")).alias("week")).distinct()
    first = weeks.groupBy(*ACCOUNT).agg(F.min("week").alias("cohort_week"))
    active = _null_safe(weeks, first, ACCOUNT).withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("n_active"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention")
    )


def daily_counts_filled(kept: DataFrame) -> DataFrame:
    """Per account, every day from its first to its last active day with its event count (0 when none)."""
    counts = kept.groupBy(*ACCOUNT, "day").agg(F.count(F.lit(1)).alias("n_events"))
    spans = counts.groupBy(*ACCOUNT).agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    grid = spans.select(*ACCOUNT, F.explode(F.sequence("d0", "d1")).alias("day"))
    return _null_safe(grid, counts, [*ACCOUNT, "day"], how="left").withColumn(
        "n_events", F.coalesce("n_events", F.lit(0)).cast("long")
    )


def usage_moving_average(kept: DataFrame) -> DataFrame:
    """Per account and day, the event count and its trailing seven-day mean."""
    d = daily_counts_filled(kept)
    w = Window.partitionBy(*ACCOUNT).orderBy("day").rowsBetween(-6, 0)
    return d.select(*ACCOUNT, "day", "n_events", (F.sum("n_events").over(w) / 7.0).alias("avg_7d"))


def usage_spikes(kept: DataFrame, sigmas: float = 4.0, min_events: int = 20) -> DataFrame:
    """Account-days whose count exceeds the previous 28 days' mean by ``sigmas`` standard deviations."""
    d = daily_counts_filled(kept)
    order = Window.partitionBy(*ACCOUNT).orderBy("day")
    prev = order.rowsBetween(-28, -1)
    d = d.select(
        *ACCOUNT,
        "day",
        "n_events",
        F.row_number().over(order).alias("idx"),
        F.avg("n_events").over(prev).alias("mean_28d"),
        F.stddev_pop("n_events").over(prev).alias("std_28d"),
    )
    return d.filter(
        (F.col("idx") > 28)
        & (F.col("n_events") > F.col("mean_28d") + sigmas * F.col("std_28d"))
        & (F.col("n_events") >= min_events)
    ).select(*ACCOUNT, "day", "n_events", "mean_28d", "std_28d")


def role_usage_matrix(kept: DataFrame, grants: DataFrame) -> DataFrame:
    """Events by role held (defined roles of the latest export) and event type.

    Events are first reduced to per-account counts, so the join with roles
    touches one row per account and type, not one per event.
    """
    per = kept.groupBy(*ACCOUNT, "event_type").agg(F.count(F.lit(1)).alias("n"))
    roles = grants.filter("role_defined").select(*ACCOUNT, "role").distinct()
    j = _null_safe(per, roles, ACCOUNT, how="left").withColumn("role", F.coalesce("role", F.lit("(none)")))
    return j.groupBy("role", "event_type").agg(
        F.sum("n").alias("n_events"), F.countDistinct(F.struct(*ACCOUNT)).alias("n_accounts")
    )


def user_activity_profile(kept: DataFrame) -> DataFrame:
    """Per account: first/last event, counts, active days, favourite type and total value."""
    totals = kept.groupBy(*ACCOUNT).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("day").alias("active_days"),
        decimal_total(F.col("value")).alias("total_value"),
    )
    by_type = kept.groupBy(*ACCOUNT, "event_type").agg(F.count(F.lit(1)).alias("n"))
    top = by_type.groupBy(*ACCOUNT).agg(
        F.min_by("event_type", F.struct((-F.col("n")).alias("neg"), F.col("event_type").alias("t"))).alias("top_event_type")
    )
    return _null_safe(totals, top, ACCOUNT).select(
        *ACCOUNT, "first_ts", "last_ts", "n_events", "active_days", "top_event_type", "total_value"
    )


def realm_usage_summary(kept: DataFrame) -> DataFrame:
    """Per day and realm: events, distinct accounts and total value."""
    return kept.groupBy("day", "realm").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("username").alias("n_accounts"),
        decimal_total(F.col("value")).alias("total_value"),
    )


def client_daily_usage(kept: DataFrame, realms: DataFrame) -> DataFrame:
    """Events, accounts and value per day, realm and client, marked by whether the realm lists the client.

    NULL realms and clients are groups of their own and never listed.
    """
    clients = realms.select("realm", F.explode("clients.clientId").alias("client_id")).distinct().withColumn("listed", F.lit(True))
    per = kept.groupBy("day", "realm", "client_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("username").alias("n_accounts"),
        decimal_total(F.col("value")).alias("total_value"),
    )
    return per.join(clients, ["realm", "client_id"], "left").select(
        "day", "realm", "client_id", "n_events", "n_accounts", "total_value", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def entitlement_usage_gap(kept: DataFrame, entitled: DataFrame) -> DataFrame:
    """Entitled accounts that never view a report, and accounts that use reports without being entitled."""
    reports = kept.filter(F.col("event_type").isin("report_view", "report_download", "export_csv"))
    used = reports.groupBy(*ACCOUNT).agg(
        F.count(F.lit(1)).alias("n_report_events"),
        F.max("ts").alias("last_report_ts"),
        F.max(F.col("event_type") == "report_view").alias("viewed"),
    )
    entitled = entitled.select(*ACCOUNT).distinct().withColumn("entitled", F.lit(True))
    # Entitled accounts have no NULL in their key, so a plain join keeps the NULL realms of the events apart.
    gap = F.when(F.col("entitled") & ~F.coalesce("viewed", F.lit(False)), "entitled_unused").when(
        F.col("entitled").isNull(), "used_unentitled"
    )
    return used.join(entitled, ACCOUNT, "full").withColumn("gap", gap).filter(F.col("gap").isNotNull()).select(
        *ACCOUNT, "gap", F.coalesce("n_report_events", F.lit(0)).alias("n_report_events"), "last_report_ts"
    )


def late_event_report(dedup: DataFrame, span_start=SPAN_START, span_end=SPAN_END, late_seconds: int = 3600) -> DataFrame:
    """Per event day: events, late arrivals (over an hour), greatest lateness and late share."""
    ev = dedup.filter(
        (F.col("ts") >= F.lit(span_start).cast("timestamp_ntz")) & (F.col("ts") < F.lit(span_end).cast("timestamp_ntz"))
    )
    lateness = (F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col("ts").cast("timestamp"))) / 1e6
    ev = ev.withColumn("lateness", lateness)
    return (
        ev.groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.sum((F.col("lateness") > late_seconds).cast("long")).alias("n_late"),
            F.max("lateness").alias("max_lateness_s"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_events"))
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per arrival day: rows, repeated deliveries and exact repeats."""
    per = events.groupBy("event_id", "received_at").agg(F.count(F.lit(1)).alias("c"))
    first = Window.partitionBy("event_id")
    per = per.withColumn("is_first", F.col("received_at") == F.min("received_at").over(first))
    return per.groupBy(F.to_date("received_at").alias("day")).agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.when(F.col("is_first"), F.col("c") - 1).otherwise(F.col("c"))).alias("n_repeats"),
        F.sum(F.when(F.col("is_first"), F.col("c") - 1).otherwise(0)).alias("n_exact_repeats"),
    )


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        t = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = t if cond is None else cond & t
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
DEDUP_SQL = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
           CAST(count(*) OVER (PARTITION BY event_id) AS INTEGER) AS n_deliveries
    FROM usage_events) WHERE rn = 1)
"""

KEPT_SQL = f"""
{DEDUP_SQL},
kept AS (
  SELECT * EXCLUDE (event_type), lower(trim(event_type)) AS event_type, CAST(ts AS DATE) AS day FROM dedup
  WHERE ts IS NOT NULL AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01' AND username IS NOT NULL
    AND lower(trim(event_type)) IN ('report_view', 'report_download', 'filter_change', 'export_csv', 'login', 'api_call', 'error'))
"""

USAGE_DEDUP_SQL = f"WITH {DEDUP_SQL} SELECT * FROM dedup"

USAGE_ROLLUP_SQL = f"""
WITH {KEPT_SQL}
SELECT CASE grouping(month, realm, event_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
       realm, event_type, month, count(*) AS n_events,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM kept)
GROUP BY ROLLUP (month, realm, event_type)
"""

USER_SESSIONS_SQL = f"""
WITH {KEPT_SQL},
o AS (SELECT *, lag(ts) OVER (PARTITION BY realm, username ORDER BY ts, event_id) AS prev FROM kept),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY realm, username ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT realm, username, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(DISTINCT event_type) AS n_types, CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM s GROUP BY realm, username, sid
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {KEPT_SQL},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
realms_ AS (SELECT DISTINCT realm FROM kept),
act AS (SELECT DISTINCT realm, username, day FROM kept)
SELECT r.realm, d.day,
  (SELECT count(DISTINCT username) FROM act a WHERE a.realm IS NOT DISTINCT FROM r.realm AND a.day = d.day) AS dau,
  (SELECT count(DISTINCT username) FROM act a WHERE a.realm IS NOT DISTINCT FROM r.realm AND a.day BETWEEN d.day - 6 AND d.day) AS wau,
  (SELECT count(DISTINCT username) FROM act a WHERE a.realm IS NOT DISTINCT FROM r.realm AND a.day BETWEEN d.day - 29 AND d.day) AS mau
FROM realms_ r, days d
"""

TOP_USERS_MONTHLY_SQL = f"""
WITH {KEPT_SQL},
per AS (SELECT realm, CAST(date_trunc('month', ts) AS DATE) AS month, username,
               CAST(sum(CAST(coalesce(value, 0) AS DECIMAL(18, 2))) AS DOUBLE) AS total_value, count(*) AS n_events
        FROM kept GROUP BY ALL)
SELECT * FROM (
  SELECT realm, month, CAST(row_number() OVER (PARTITION BY realm, month ORDER BY total_value DESC, n_events DESC, username) AS INTEGER) AS rank,
         username, total_value, n_events FROM per) WHERE rank <= 10
"""

RETENTION_COHORTS_SQL = f"""
WITH {KEPT_SQL},
w AS (SELECT DISTINCT realm, username, CAST(date_trunc('week', ts) AS DATE) AS week FROM kept),
c AS (SELECT realm, username, min(week) AS cohort_week FROM w GROUP BY ALL),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
       any_value(sz.cohort_size) AS cohort_size, count(*) AS n_active, count(*) / any_value(sz.cohort_size) AS retention
FROM w JOIN c ON w.realm IS NOT DISTINCT FROM c.realm AND w.username = c.username JOIN sz USING (cohort_week)
GROUP BY 1, 2
"""

USAGE_MOVING_AVERAGE_SQL = f"""
WITH {KEPT_SQL},
cnt AS (SELECT realm, username, day, count(*) AS n FROM kept GROUP BY ALL),
span AS (SELECT realm, username, min(day) AS d0, max(day) AS d1 FROM cnt GROUP BY ALL),
grid AS (SELECT realm, username, CAST(unnest(range(d0, d1 + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
f AS (SELECT g.realm, g.username, g.day, coalesce(c.n, 0) AS n_events FROM grid g
      LEFT JOIN cnt c ON g.realm IS NOT DISTINCT FROM c.realm AND g.username = c.username AND g.day = c.day)
SELECT realm, username, day, n_events,
       sum(n_events) OVER (PARTITION BY realm, username ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM f
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH {KEPT_SQL},
t AS (SELECT realm, username, event_type, count(*) AS n FROM kept GROUP BY ALL),
top AS (SELECT realm, username, arg_min(event_type, (-n, event_type)) AS top_event_type FROM t GROUP BY ALL)
SELECT k.realm, k.username, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       count(DISTINCT day) AS active_days, any_value(top.top_event_type) AS top_event_type,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM kept k JOIN top ON k.realm IS NOT DISTINCT FROM top.realm AND k.username = top.username
GROUP BY k.realm, k.username
"""

REALM_USAGE_SUMMARY_SQL = f"""
WITH {KEPT_SQL}
SELECT day, realm, count(*) AS n_events, count(DISTINCT username) AS n_accounts,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM kept GROUP BY ALL
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {DEDUP_SQL},
e AS (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lateness FROM dedup
      WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01')
SELECT CAST(ts AS DATE) AS day, count(*) AS n_events, count(*) FILTER (WHERE lateness > 3600) AS n_late,
       max(lateness) AS max_lateness_s, count(*) FILTER (WHERE lateness > 3600) / count(*) AS late_share
FROM e GROUP BY ALL
"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
                  min(received_at) OVER (PARTITION BY event_id) AS first_at FROM usage_events)
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE rn > 1) AS n_repeats,
       count(*) FILTER (WHERE rn > 1 AND received_at = first_at) AS n_exact_repeats
FROM r GROUP BY ALL
"""

USAGE_REPORT_SQL = f"""
WITH {DEDUP_SQL},
{LATEST_ACCOUNTS_SQL},
ent AS (SELECT a.realm, a.username FROM acc a JOIN realms r ON r.realm = a.realm
        WHERE coalesce(a.enabled, false) AND coalesce(r.enabled, false)
          AND coalesce(list_contains(a.realmRoles, 'prothetic_user'), false)
          AND EXISTS (SELECT 1 FROM defined d WHERE d.realm = a.realm AND d.role = 'prothetic_user'))
SELECT realm, username, CAST(date_trunc('day', ts) AS DATE) AS period_start, event_type, count(*) AS n_events,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM dedup e
WHERE ts IS NOT NULL AND EXISTS (SELECT 1 FROM ent WHERE ent.realm = e.realm AND ent.username = e.username)
GROUP BY ALL
"""


def merge_totals(old: DataFrame | None, add: DataFrame, key: list[str]) -> DataFrame:
    """Add (n_events, DECIMAL total, first_ts, last_ts) of ``add`` into ``old`` by ``key``.

    Keys compare NULL-safe, so NULL groups merge like any other.  A total
    stays NULL only while every value behind it is NULL.
    """
    if old is None:
        return add
    cond = [F.col(f"o.{k}").eqNullSafe(F.col(f"a.{k}")) for k in key]
    j = old.alias("o").join(add.alias("a"), cond, "full")
    total = F.when(F.col("o.total").isNull(), F.col("a.total")).when(F.col("a.total").isNull(), F.col("o.total")).otherwise(
        F.col("o.total") + F.col("a.total")
    )
    present = F.col(f"o.{key[0]}").isNotNull() | F.col("o.n_events").isNotNull()
    keys = [F.when(present, F.col(f"o.{k}")).otherwise(F.col(f"a.{k}")).alias(k) for k in key]
    cols = [
        (F.coalesce("o.n_events", F.lit(0)) + F.coalesce("a.n_events", F.lit(0))).alias("n_events"),
        total.cast("decimal(28,2)").alias("total"),
    ]
    for c, pick in (("first_ts", F.least), ("last_ts", F.greatest)):
        if c in add.columns:
            cols.append(pick(f"o.{c}", f"a.{c}").alias(c))
    return j.select(*keys, *cols)

ROLE_USAGE_MATRIX_SQL = f"""
WITH {KEPT_SQL}, {LATEST_ACCOUNTS_SQL},
held AS (SELECT DISTINCT g.* FROM (SELECT realm, username, unnest(realmRoles) AS role FROM acc) g JOIN defined USING (realm, role))
SELECT coalesce(role, '(none)') AS role, event_type, count(*) AS n_events, count(DISTINCT (k.realm, k.username)) AS n_accounts
FROM kept k LEFT JOIN held h ON h.realm = k.realm AND h.username = k.username GROUP BY ALL
"""

USAGE_TREND_FORECAST_SQL = f"""
WITH {KEPT_SQL},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
counts AS (
  SELECT r.realm, d.day - DATE '2024-01-01' AS t, (SELECT count(*) FROM kept k WHERE k.realm = r.realm AND k.day = d.day) AS n
  FROM (SELECT DISTINCT realm FROM kept WHERE realm IS NOT NULL) r, days d),
fit AS (SELECT realm, regr_slope(n, t) AS slope, regr_intercept(n, t) AS intercept FROM counts GROUP BY realm)
SELECT realm, CAST(d AS DATE) AS day, intercept + slope * (CAST(d AS DATE) - DATE '2024-01-01') AS forecast, slope, intercept
FROM fit, range(DATE '2024-04-01', DATE '2024-04-15', INTERVAL 1 DAY) t(d)
"""
