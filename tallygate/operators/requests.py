"""Report API request log: token gate, outcome seen by the user, authorization audit.

The report page sends ``GET /reports`` with ``Authorization: Bearer
<token>`` and ignores the HTTP status of the answer, so a 4xx or 5xx reply
looks like success to the user.  These operators audit the recorded
requests; they authenticate no one.  No output carries ``auth_header`` or
any part of a token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.operators.identity import LATEST_ACCOUNTS_SQL, is_true

REQUEST_COLUMNS = [
    "request_id", "ts", "realm", "username", "client_id", "status", "error_message",
    "redirect_uri", "origin", "duration_ms", "remote_addr",
]
BEARER_PREFIX = "Bearer "


def has_token(auth_header: Column) -> Column:
    """``Bearer `` (this case, one space) followed by at least one character; NULL fails."""
    return F.coalesce(
        auth_header.startswith(BEARER_PREFIX) & (F.length(auth_header) > len(BEARER_PREFIX)), F.lit(False)
    )


def token_gate(requests: DataFrame) -> DataFrame:
    """Requests that carry a non-empty bearer token, without the header."""
    return requests.filter(has_token(F.col("auth_header"))).select(*REQUEST_COLUMNS)


def outcome_columns(requests: DataFrame) -> DataFrame:
    """Add outcome, message and hidden_http_error (first rule wins)."""
    token = has_token(F.col("auth_header"))
    outcome = F.when(~token, "not_authenticated").when(F.col("status").isNull(), "failed").otherwise("completed")
    message = (
        F.when(~token, "Not authenticated")
        .when(F.col("status").isNull(), F.coalesce(F.col("error_message"), F.lit("An error occurred")))
    )
    d = requests.withColumn("outcome", outcome).withColumn("message", message)
    return d.withColumn(
        "hidden_http_error", F.coalesce((F.col("outcome") == "completed") & (F.col("status") >= 400), F.lit(False))
    )


def request_outcome(requests: DataFrame) -> DataFrame:
    return outcome_columns(requests).select("request_id", "outcome", "message", "hidden_http_error")


def request_authorization(
    requests: DataFrame, realms: DataFrame, clients: DataFrame, users: DataFrame, entitled: DataFrame
) -> DataFrame:
    """Each request gets ``allow`` or its first reason for denial.

    ``clients`` is ``realm_clients``; ``users`` is ``realm_users``;
    ``entitled`` is ``report_entitlement``.  Accounts and their entitlement
    are merged first so the request log is joined with them once.
    """
    realm_state = realms.select("realm", F.col("enabled").alias("__realm_enabled"), F.lit(True).alias("__realm_known"))
    client_state = clients.select(
        "realm", "client_id", F.col("enabled").alias("__client_enabled"), F.col("bearer_only").alias("__bearer_only"),
        F.lit(True).alias("__client_known"),
    )
    account_state = users.select("realm", "username", F.col("enabled").alias("__user_enabled"), F.lit(True).alias("__user_known")).join(
        entitled.select("realm", "username", F.lit(True).alias("__entitled")), ["realm", "username"], "left"
    )
    d = (
        requests.select("request_id", "realm", "username", "client_id", "auth_header")
        .join(realm_state, "realm", "left")
        .join(client_state, ["realm", "client_id"], "left")
        .join(account_state, ["realm", "username"], "left")
    )
    decision = (
        F.when(~has_token(F.col("auth_header")), "no_token")
        .when(~is_true(F.col("__realm_known")) | ~is_true(F.col("__realm_enabled")), "realm_inactive")
        .when(
            ~is_true(F.col("__client_known")) | ~is_true(F.col("__client_enabled")) | is_true(F.col("__bearer_only")),
            "client_rejected",
        )
        .when(~is_true(F.col("__user_known")), "unknown_user")
        .when(~is_true(F.col("__user_enabled")), "user_disabled")
        .when(~is_true(F.col("__entitled")), "missing_role")
        .otherwise("allow")
    )
    return d.select("request_id", "realm", "username", "client_id", decision.alias("decision"))


def client_allowlist(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """redirect_ok / origin_ok of every request against its client's allow-lists.

    A redirect pattern ending in ``*`` matches by prefix, any other pattern
    and every origin only exactly.  Unknown clients, NULL lists or inputs
    give false; whether the client is enabled is not considered here.
    """
    lists = clients.select("realm", "client_id", "redirect_uris", "web_origins")
    d = requests.select("request_id", "realm", "client_id", "redirect_uri", "origin").join(
        lists, ["realm", "client_id"], "left"
    )

    def matches(p):
        prefix = F.substr(p, F.lit(1), F.length(p) - 1)
        return F.when(p.endswith("*"), F.startswith(F.col("redirect_uri"), prefix)).otherwise(p == F.col("redirect_uri"))

    redirect_ok = F.coalesce(F.exists("redirect_uris", matches), F.lit(False))
    origin_ok = F.coalesce(F.array_contains("web_origins", F.col("origin")), F.lit(False))
    return d.select(
        "request_id",
        F.when(F.col("redirect_uri").isNull(), F.lit(False)).otherwise(redirect_ok).alias("redirect_ok"),
        F.when(F.col("origin").isNull(), F.lit(False)).otherwise(origin_ok).alias("origin_ok"),
    )


def request_error_rates(requests: DataFrame) -> DataFrame:
    """Daily outcome counts per realm and client, with failure rates including hidden errors."""
    d = outcome_columns(requests)

    def n(cond):
        return F.sum(cond.cast("long"))

    return (
        d.groupBy(F.to_date("ts").alias("day"), "realm", "client_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            n(F.col("outcome") == "not_authenticated").alias("n_not_authenticated"),
            n(F.col("outcome") == "failed").alias("n_failed"),
            n(F.col("outcome") == "completed").alias("n_completed"),
            n(F.col("hidden_http_error")).alias("n_hidden_errors"),
        )
        .withColumn("failure_rate", (F.col("n_failed") + F.col("n_hidden_errors")) / F.col("n_requests"))
    )


def token_reuse(requests: DataFrame) -> DataFrame:
    """Tokens presented by two or more accounts, identified by their least request_id.

    Requests are first reduced to one row per (token, account), so a token
    used by a huge number of requests is still only a few rows when the
    accounts of each token are counted.
    """
    d = requests.filter(has_token(F.col("auth_header"))).withColumn("__token", F.expr("substring(auth_header, 8)"))
    per = d.groupBy("__token", "realm", "username").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("request_id").alias("__first")
    )
    w = Window.partitionBy("__token")
    per = per.withColumn("n_accounts", F.count(F.lit(1)).over(w)).withColumn("token_group", F.min("__first").over(w))
    return per.filter(F.col("n_accounts") >= 2).select("token_group", "realm", "username", "n_accounts", "n_requests")


def failed_auth_bursts(denied: DataFrame, min_count: int = 20, window_seconds: int = 600) -> DataFrame:
    """Addresses with at least ``min_count`` denied requests within ``window_seconds``.

    For every denied request r, c(r) counts denied requests of its address in
    [r.ts, r.ts + window).  Time is cut into buckets of the window length;
    each bucket is scanned together with a copy of the following bucket, so
    an address sending a large share of all requests is spread over many
    tasks instead of one.
    """
    width = window_seconds * 1_000_000
    d = denied.select("remote_addr", "ts").withColumn("__us", F.unix_micros(F.col("ts").cast("timestamp")))
    d = d.withColumn("__b", F.floor(F.col("__us") / width))
    own = d.withColumn("__own", F.lit(True))
    ahead = d.withColumn("__b", F.col("__b") - 1).withColumn("__own", F.lit(False))
    both = own.unionByName(ahead)
    w = Window.partitionBy("remote_addr", "__b").orderBy("__us").rangeBetween(0, width - 1)
    counted = both.withColumn("c", F.count(F.lit(1)).over(w)).filter("__own")
    return (
        counted.groupBy("remote_addr")
        .agg(
            F.max("c").alias("max_in_window"),
            F.min_by("ts", F.struct((-F.col("c")).alias("neg"), F.col("__us").alias("us"))).alias("window_start"),
            F.count(F.lit(1)).alias("n_denied"),
        )
        .filter(F.col("max_in_window") >= min_count)
    )


def request_latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of duration_ms per day and client; each is an observed value."""
    d = requests.filter(F.col("duration_ms").isNotNull())
    return d.groupBy(F.to_date("ts").alias("day"), "client_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
    ).select(
        "day", "client_id", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
HAS_TOKEN_SQL = "coalesce(starts_with(auth_header, 'Bearer ') AND length(auth_header) > 7, false)"

TOKEN_GATE_SQL = f"SELECT * EXCLUDE (auth_header) FROM report_requests WHERE {HAS_TOKEN_SQL}"

REQUEST_OUTCOME_SQL = f"""
SELECT request_id,
  CASE WHEN NOT {HAS_TOKEN_SQL} THEN 'not_authenticated' WHEN status IS NULL THEN 'failed' ELSE 'completed' END AS outcome,
  CASE WHEN NOT {HAS_TOKEN_SQL} THEN 'Not authenticated' WHEN status IS NULL THEN coalesce(error_message, 'An error occurred') END AS message,
  coalesce({HAS_TOKEN_SQL} AND status IS NOT NULL AND status >= 400, false) AS hidden_http_error
FROM report_requests
"""

CLIENTS_SQL = """
cl AS (
  SELECT realm, c.clientId AS client_id, c.enabled AS enabled, c.bearerOnly AS bearer_only,
         c.redirectUris AS redirect_uris, c.webOrigins AS web_origins
  FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY realm, c.clientId ORDER BY pos) AS rn
          FROM (SELECT realm, unnest(clients) AS c, generate_subscripts(clients, 1) AS pos FROM realms)
          WHERE c.clientId IS NOT NULL) WHERE rn = 1))
"""

CLIENT_ALLOWLIST_SQL = f"""
WITH {CLIENTS_SQL}
SELECT q.request_id,
  coalesce(q.redirect_uri IS NOT NULL AND len(list_filter(cl.redirect_uris, lambda p: CASE WHEN suffix(p, '*')
      THEN starts_with(q.redirect_uri, p[1:length(p) - 1]) ELSE p = q.redirect_uri END)) > 0, false) AS redirect_ok,
  coalesce(q.origin IS NOT NULL AND list_contains(cl.web_origins, q.origin), false) AS origin_ok
FROM report_requests q LEFT JOIN cl ON cl.realm = q.realm AND cl.client_id = q.client_id
"""

REQUEST_AUTHORIZATION_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}, {CLIENTS_SQL},
ent AS (SELECT a.realm, a.username FROM acc a JOIN realms r ON r.realm = a.realm
        WHERE coalesce(a.enabled, false) AND coalesce(r.enabled, false)
          AND coalesce(list_contains(a.realmRoles, 'prothetic_user'), false)
          AND EXISTS (SELECT 1 FROM defined d WHERE d.realm = a.realm AND d.role = 'prothetic_user'))
SELECT q.request_id, q.realm, q.username, q.client_id,
  CASE WHEN NOT {HAS_TOKEN_SQL.replace("auth_header", "q.auth_header")} THEN 'no_token'
       WHEN r.realm IS NULL OR NOT coalesce(r.enabled, false) THEN 'realm_inactive'
       WHEN cl.client_id IS NULL OR NOT coalesce(cl.enabled, false) OR coalesce(cl.bearer_only, false) THEN 'client_rejected'
       WHEN a.username IS NULL THEN 'unknown_user'
       WHEN NOT coalesce(a.enabled, false) THEN 'user_disabled'
       WHEN ent.username IS NULL THEN 'missing_role'
       ELSE 'allow' END AS decision
FROM report_requests q
LEFT JOIN realms r ON r.realm = q.realm
LEFT JOIN cl ON cl.realm = q.realm AND cl.client_id = q.client_id
LEFT JOIN acc a ON a.realm = q.realm AND a.username = q.username
LEFT JOIN ent ON ent.realm = q.realm AND ent.username = q.username
"""

REQUEST_ERROR_RATES_SQL = f"""
WITH o AS ({REQUEST_OUTCOME_SQL}),
q AS (SELECT * FROM report_requests JOIN o USING (request_id))
SELECT CAST(ts AS DATE) AS day, realm, client_id, count(*) AS n_requests,
  count(*) FILTER (WHERE outcome = 'not_authenticated') AS n_not_authenticated,
  count(*) FILTER (WHERE outcome = 'failed') AS n_failed,
  count(*) FILTER (WHERE outcome = 'completed') AS n_completed,
  count(*) FILTER (WHERE hidden_http_error) AS n_hidden_errors,
  (count(*) FILTER (WHERE outcome = 'failed') + count(*) FILTER (WHERE hidden_http_error)) / count(*) AS failure_rate
FROM q GROUP BY ALL
"""

TOKEN_REUSE_SQL = f"""
WITH t AS (SELECT request_id, realm, username, substr(auth_header, 8) AS token FROM report_requests WHERE {HAS_TOKEN_SQL}),
g AS (SELECT token, min(request_id) AS token_group, count(DISTINCT (realm, username)) AS n_accounts FROM t GROUP BY token)
SELECT g.token_group, t.realm, t.username, g.n_accounts, count(*) AS n_requests
FROM t JOIN g USING (token) WHERE g.n_accounts >= 2 GROUP BY ALL
"""

FAILED_AUTH_BURSTS_SQL = f"""
WITH a AS ({REQUEST_AUTHORIZATION_SQL}),
d AS (SELECT q.remote_addr, q.ts FROM report_requests q JOIN a USING (request_id) WHERE a.decision <> 'allow'),
c AS (SELECT d1.remote_addr, d1.ts,
        (SELECT count(*) FROM d d2 WHERE d2.remote_addr = d1.remote_addr AND d2.ts >= d1.ts AND d2.ts < d1.ts + INTERVAL 10 MINUTE) AS c
      FROM d d1)
SELECT remote_addr, max(c) AS max_in_window, arg_min(ts, (-c, ts)) AS window_start, count(*) AS n_denied
FROM c GROUP BY remote_addr HAVING max(c) >= 20
"""
