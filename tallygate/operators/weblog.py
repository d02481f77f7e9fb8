"""Frontend web-server access log: routing, CORS checks and visitor analytics.

The frontend's server answers a path with the file of that name, a
directory with its index file, ``/50x.html`` only as an exact file, and
anything else with ``/index.html`` (the single-page-app fallback).  That
fallback hides broken links: a missing ``/static/app.js`` is answered with
the index page and status 200.  ``route_resolution`` makes that visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.ranking import global_row_number
from tallygate.functions.sessions import with_session_start
from tallygate.functions.text import strip_query

# CORS allow-lists of the frontend's server configuration.
ALLOWED_METHODS = ["GET", "POST", "OPTIONS"]
ALLOWED_HEADERS = [
    "DNT", "User-Agent", "X-Requested-With", "If-Modified-Since", "Cache-Control", "Content-Type", "Range", "Authorization",
]
# Paths the server answers only as exact files, with no index-page fallback.
EXACT_ONLY = "/50x.html"
FALLBACK_PATH = "/index.html"
# Index files tried for a directory, in order.
INDEX_FILES = ["index.html", "index.htm"]


def cors_check(access_log: DataFrame, methods=ALLOWED_METHODS, headers=ALLOWED_HEADERS) -> DataFrame:
    """cors_ok and the sorted distinct lower-cased header names that are not allowed."""
    allowed = F.array(*[F.lit(h.lower()) for h in headers])
    items = F.filter(
        F.transform(F.split(F.coalesce(F.col("request_headers"), F.lit("")), ","), lambda x: F.lower(F.trim(x))),
        lambda x: x != "",
    )
    unlisted = F.array_sort(F.array_distinct(F.filter(items, lambda x: ~F.array_contains(allowed, x))))
    d = access_log.select("request_id", F.col("method").isin(*methods).alias("__m"), unlisted.alias("unlisted_headers"))
    return d.select(
        "request_id",
        (F.coalesce(F.col("__m"), F.lit(False)) & (F.size("unlisted_headers") == 0)).alias("cors_ok"),
        "unlisted_headers",
    )


def site_directories(site_files: DataFrame) -> DataFrame:
    """Every directory (path prefix ending in '/') of the site, with the index file it serves."""
    parts = F.split("path", "/")
    prefixes = site_files.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
            )
        ).alias("dir")
    ).distinct()
    files = site_files.select("path")
    # Resolve the index file by joining each candidate name with the file list.
    d = prefixes
    for i, name in enumerate(INDEX_FILES):
        hit = files.select(F.col("path").alias(f"__idx{i}"))
        d = d.join(hit, F.concat(d["dir"], F.lit(name)) == hit[f"__idx{i}"], "left")
    served = F.coalesce(*[F.col(f"__idx{i}") for i in range(len(INDEX_FILES))])
    return d.select("dir", served.alias("index_path"))


def route_resolution(access_log: DataFrame, site_files: DataFrame) -> DataFrame:
    """(request_id, path, resolution, served_path) for every logged request.

    Resolutions, first that applies: ``file``, ``missing`` (exact-only
    path), ``index`` / ``no_index`` (a directory with / without an index
    file), ``fallback`` (answered with the index page).
    """
    files = site_files.select(F.col("path").alias("__file"))
    dirs = site_directories(site_files)
    d = access_log.select("request_id", strip_query(F.col("uri")).alias("path"))
    d = d.withColumn("__dir", F.when(F.col("path").endswith("/"), F.col("path")).otherwise(F.concat("path", F.lit("/"))))
    d = d.join(files, d["path"] == files["__file"], "left").join(dirs, d["__dir"] == dirs["dir"], "left")
    resolution = (
        F.when(F.col("__file").isNotNull(), "file")
        .when(F.col("path") == EXACT_ONLY, "missing")
        .when(F.col("dir").isNotNull() & F.col("index_path").isNotNull(), "index")
        .when(F.col("dir").isNotNull(), "no_index")
        .otherwise("fallback")
    )
    served = (
        F.when(F.col("__file").isNotNull(), F.col("path"))
        .when(F.col("path") == EXACT_ONLY, F.lit(None))
        .when(F.col("dir").isNotNull(), F.col("index_path"))
        .otherwise(F.lit(FALLBACK_PATH))
    )
    return d.select("request_id", "path", resolution.alias("resolution"), served.cast("string").alias("served_path"))


def broken_links(access_log: DataFrame, routes: DataFrame) -> DataFrame:
    """File-like paths silently answered by the fallback, ranked by hits (all of them)."""
    fb = routes.filter(
        (F.col("resolution") == "fallback") & F.substring_index(F.col("path"), "/", -1).contains(".")
    ).select("request_id", "path")
    hits = access_log.select("request_id", "remote_addr", "ts").join(fb, "request_id")
    per = hits.groupBy("path").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("remote_addr").alias("n_addresses"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return global_row_number(per, [F.col("hits").desc(), F.col("path").asc()], "rank")


def top_uris(access_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths per day."""
    per = access_log.groupBy(F.to_date("ts").alias("day"), strip_query(F.col("uri")).alias("path")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    w = Window.partitionBy("day").orderBy(F.col("hits").desc(), F.col("path").asc())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "path", "hits"
    )


def visitor_sessions(access_log: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Sessions of (remote_addr, user_agent) visitors separated by gaps over ``gap_seconds``."""
    d = access_log.select("ts", "remote_addr", "user_agent", strip_query(F.col("uri")).alias("path"))
    s = with_session_start(d, ["remote_addr", "user_agent"], "ts", gap_seconds)
    return s.groupBy("remote_addr", "user_agent", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n_hits"), F.countDistinct("path").alias("n_paths")
    )


def approx_distinct_visitors(access_log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: exact hits and an HLL estimate of distinct client addresses."""
    return access_log.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("remote_addr", lg_k)).alias("approx_addresses"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
CORS_CHECK_SQL = """
WITH h AS (
  SELECT request_id, method,
    list_sort(list_distinct(list_filter(
      list_transform(string_split(coalesce(request_headers, ''), ','), lambda x: lower(trim(x))),
      lambda x: x <> '' AND NOT list_contains(['dnt', 'user-agent', 'x-requested-with', 'if-modified-since',
                                               'cache-control', 'content-type', 'range', 'authorization'], x)))) AS u
  FROM access_log)
SELECT request_id, method IN ('GET', 'POST', 'OPTIONS') AND len(u) = 0 AS cors_ok, u AS unlisted_headers FROM h
"""

ROUTE_RESOLUTION_SQL = """
WITH p AS (SELECT request_id, split_part(uri, '?', 1) AS path FROM access_log),
q AS (SELECT *, CASE WHEN suffix(path, '/') THEN path ELSE path || '/' END AS d FROM p),
r AS (SELECT q.*,
        EXISTS (SELECT 1 FROM site_files s WHERE s.path = q.path) AS is_file,
        EXISTS (SELECT 1 FROM site_files s WHERE starts_with(s.path, q.d)) AS is_dir,
        EXISTS (SELECT 1 FROM site_files s WHERE s.path = q.d || 'index.html') AS has_html,
        EXISTS (SELECT 1 FROM site_files s WHERE s.path = q.d || 'index.htm') AS has_htm
      FROM q)
SELECT request_id, path,
  CASE WHEN is_file THEN 'file' WHEN path = '/50x.html' THEN 'missing'
       WHEN is_dir AND (has_html OR has_htm) THEN 'index' WHEN is_dir THEN 'no_index' ELSE 'fallback' END AS resolution,
  CASE WHEN is_file THEN path WHEN path = '/50x.html' THEN NULL
       WHEN is_dir AND has_html THEN d || 'index.html' WHEN is_dir AND has_htm THEN d || 'index.htm'
       WHEN is_dir THEN NULL ELSE '/index.html' END AS served_path
FROM r
"""

BROKEN_LINKS_SQL = f"""
WITH rr AS ({ROUTE_RESOLUTION_SQL}),
h AS (SELECT a.*, rr.path FROM access_log a JOIN rr USING (request_id)
      WHERE rr.resolution = 'fallback' AND contains(regexp_extract(rr.path, '[^/]*$'), '.')),
per AS (SELECT path, count(*) AS hits, count(DISTINCT remote_addr) AS n_addresses, min(ts) AS first_ts, max(ts) AS last_ts
        FROM h GROUP BY path)
SELECT *, CAST(row_number() OVER (ORDER BY hits DESC, path) AS INTEGER) AS rank FROM per
"""

TOP_URIS_SQL = """
WITH per AS (SELECT CAST(ts AS DATE) AS day, split_part(uri, '?', 1) AS path, count(*) AS hits FROM access_log GROUP BY ALL)
SELECT * FROM (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, path) AS INTEGER) AS rank, path, hits FROM per)
WHERE rank <= 10
"""

VISITOR_SESSIONS_SQL = """
WITH o AS (SELECT *, split_part(uri, '?', 1) AS path,
             lag(ts) OVER (PARTITION BY remote_addr, user_agent ORDER BY ts, request_id) AS prev FROM access_log),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY remote_addr, user_agent ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT remote_addr, user_agent, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_hits,
       count(DISTINCT path) AS n_paths
FROM s GROUP BY remote_addr, user_agent, sid
"""
