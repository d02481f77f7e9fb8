"""Which reports accounts use, and which they view together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.sessions import with_session_start
from tallygate.operators.approx import text_property
from tallygate.operators.usage import ACCOUNT, KEPT_SQL, SESSION_GAP_SECONDS, kept_events


def report_events(events: DataFrame) -> DataFrame:
    """Kept events with the report they name; read before the dedup, so ``props`` is never shuffled."""
    named = events.withColumn("report", text_property("report"))
    return kept_events(named, columns=["ts", "realm", "username", "event_type", "report"])


def report_popularity(kept: DataFrame) -> DataFrame:
    """Views, downloads, exports and distinct accounts of each report per month."""
    kinds = {"n_views": "report_view", "n_downloads": "report_download", "n_exports": "export_csv"}
    used = kept.filter(F.col("report").isNotNull() & F.col("event_type").isin(*kinds.values()))
    counts = [F.count_if(F.col("event_type") == kind).alias(name) for name, kind in kinds.items()]
    # Counting per account first keeps the distinct accounts of a popular report out of one task's memory.
    per = used.groupBy(F.to_date(F.date_trunc("month", "ts")).alias("month"), "report", *ACCOUNT).agg(*counts)
    return per.groupBy("month", "report").agg(*[F.sum(n).alias(n) for n in kinds], F.count("*").alias("n_accounts"))


def related_reports(kept: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Pairs of reports viewed in one session, with the lift over independent viewing.

    Sessions that viewed the same set of reports are counted together before any pair is made.
    """
    views = kept.filter((F.col("event_type") == "report_view") & F.col("report").isNotNull())
    sessions = with_session_start(views, ACCOUNT, "ts", gap_seconds, among=kept).groupBy(*ACCOUNT, "session_start").agg(
        F.array_sort(F.collect_set("report")).alias("reports")
    )
    sets = sessions.groupBy("reports").agg(F.count("*").alias("n"))
    each = sets.select("n", F.explode("reports").alias("report")).groupBy("report").agg(F.sum("n").alias("n"))
    later = sets.select("n", "reports", F.posexplode("reports").alias("at", "report_a"))
    pairs = later.select("n", "report_a", F.explode(F.slice("reports", F.col("at") + 2, F.size("reports"))).alias("report_b"))
    together = pairs.groupBy("report_a", "report_b").agg(F.sum("n").alias("n_together"))
    lift = F.col("n_together") * F.col("n_sessions") / (F.col("n_a") * F.col("n_b"))
    return (
        together.join(each.toDF("report_a", "n_a"), "report_a").join(each.toDF("report_b", "n_b"), "report_b")
        .crossJoin(F.broadcast(sets.agg(F.sum("n").alias("n_sessions"))))  # one row
        .select("report_a", "report_b", "n_together", "n_a", "n_b", lift.alias("lift"))
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
REPORTED_SQL = f"""
{KEPT_SQL},
reported AS (
  SELECT *, CASE WHEN json_valid(props) THEN
    CASE WHEN json_type(props, '$.report') = 'VARCHAR' THEN json_extract_string(props, '$.report') END END AS report
  FROM kept)
"""

REPORT_POPULARITY_SQL = f"""
WITH {REPORTED_SQL}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, report, count(*) FILTER (event_type = 'report_view') AS n_views,
       count(*) FILTER (event_type = 'report_download') AS n_downloads, count(*) FILTER (event_type = 'export_csv') AS n_exports,
       count(DISTINCT (coalesce('r' || realm, ''), username)) AS n_accounts
FROM reported WHERE report IS NOT NULL AND event_type IN ('report_view', 'report_download', 'export_csv') GROUP BY 1, 2
"""

RELATED_REPORTS_SQL = f"""
WITH {REPORTED_SQL},
o AS (SELECT *, lag(ts) OVER (PARTITION BY realm, username ORDER BY ts, event_id) AS prev FROM reported),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY realm, username ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM o),
v AS (SELECT DISTINCT coalesce('r' || realm, '') AS realm, username, sid, report FROM s
      WHERE event_type = 'report_view' AND report IS NOT NULL),
c AS (SELECT report, count(*) AS n FROM v GROUP BY report),
p AS (SELECT a.report AS report_a, b.report AS report_b, count(*) AS n_together
      FROM v a JOIN v b USING (realm, username, sid) WHERE a.report < b.report GROUP BY ALL)
SELECT p.*, a.n AS n_a, b.n AS n_b,
       n_together * (SELECT count(DISTINCT (realm, username, sid)) FROM v) / (a.n * b.n) AS lift
FROM p JOIN c a ON a.report = report_a JOIN c b ON b.report = report_b
"""
