"""Entitlement and identity audits across realm exports and the directory.

The directory is federated into one realm (``DIRECTORY_REALM``): a person's
``uid`` is that realm's username.  Realm records win every clash, so the
directory can add identities and grants but never re-enable an account.
No function here returns a credential value or a hash of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.text import decimal_total, email_norm, field_norm
from tallygate.session import checkpoint_root
from tallygate.operators.identity import (
    DIRECTORY_REALM,
    LATEST_ACCOUNTS_SQL,
    REPORT_ROLE,
    export_accounts,
    is_active,
    is_true,
    report_entitlement,
)

ACCOUNT = ["realm", "username"]
# Tasks among which the requests of one account are shared.
SPREAD = 16


def directory_identities(people: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """One directory identity per uid (least dn_key wins), in the realm's column names."""
    p = people.filter(F.col("uid").isNotNull())
    first = p.groupBy("uid").agg(F.min_by(F.struct("mail", "cn", "sn", "dn_key"), "dn_key").alias("p"))
    return first.select(
        F.lit(realm).alias("realm"),
        F.col("uid").alias("username"),
        F.col("p.mail").alias("email"),
        F.col("p.cn").alias("first_name"),
        F.col("p.sn").alias("last_name"),
        F.col("p.dn_key").alias("dn_key"),
    )


def identity_union(users: DataFrame, people: DataFrame, realms: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """One identity per (realm, username) from realm accounts and directory people."""
    d = directory_identities(people, realm).drop("dn_key").withColumn("__dir", F.lit(True))
    r = users.withColumn("__realm", F.lit(True))
    j = r.join(d.select(*ACCOUNT, "__dir", *[F.col(c).alias(f"__d_{c}") for c in ("email", "first_name", "last_name")]), ACCOUNT, "full")
    in_realm = F.coalesce("__realm", F.lit(False))
    flags = realms.select(F.col("realm").alias("__fr"), F.col("enabled").alias("__fe"))
    j = j.join(flags, j["realm"] == flags["__fr"], "left")
    return j.select(
        "realm",
        "username",
        F.when(in_realm, F.col("realm_enabled")).otherwise(F.col("__fe")).alias("realm_enabled"),
        F.when(in_realm, F.col("enabled")).otherwise(F.lit(True)).alias("enabled"),
        F.when(in_realm, F.col("email")).otherwise(F.col("__d_email")).alias("email"),
        F.when(in_realm, F.col("first_name")).otherwise(F.col("__d_first_name")).alias("first_name"),
        F.when(in_realm, F.col("last_name")).otherwise(F.col("__d_last_name")).alias("last_name"),
        F.when(in_realm, F.col("roles")).alias("roles"),
        in_realm.alias("in_realm"),
        F.coalesce("__dir", F.lit(False)).alias("in_directory"),
    )


def entitlement(identities: DataFrame, realm_grants: DataFrame, directory_grants: DataFrame, role: str = REPORT_ROLE) -> DataFrame:
    """Active identities holding ``role`` from realm grants or directory grants, with the sources."""
    via_realm = (
        realm_grants.filter(F.col("role_defined") & (F.col("role") == role)).select(*ACCOUNT).distinct().withColumn("via_realm", F.lit(True))
    )
    via_dir = directory_grants.filter(F.col("role") == role).select(*ACCOUNT).distinct().withColumn("via_directory", F.lit(True))
    active = identities.filter(is_active(F.col("enabled"), F.col("realm_enabled"))).select(*ACCOUNT)
    j = active.join(via_realm, ACCOUNT, "left").join(via_dir, ACCOUNT, "left")
    return j.select(
        *ACCOUNT, is_true(F.col("via_realm")).alias("via_realm"), is_true(F.col("via_directory")).alias("via_directory")
    ).filter(F.col("via_realm") | F.col("via_directory"))


def credential_inventory(accounts: DataFrame, directory_passwords: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """Credential metadata of both stores; values never leave this function."""
    r = accounts.select("realm", "username", F.explode("credentials").alias("c")).select(
        "realm", F.lit("realm").alias("source"), "username", F.col("c.type").alias("type"), F.col("c.temporary").alias("is_temporary")
    )
    d = directory_passwords.select(
        F.lit(realm).alias("realm"), F.lit("directory").alias("source"), F.col("uid").alias("username"),
        F.lit("password").alias("type"), F.lit(False).alias("is_temporary"),
    )
    return r.unionByName(d)


def role_group_diff(realms: DataFrame, groups: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """Role names of ``realm`` against directory group names: both, role_only, group_only."""
    roles = (
        realms.filter(F.col("realm") == realm)
        .select(F.explode("roles.realm.name").alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct()
        .withColumn("r", F.lit(True))
    )
    names = groups.select(F.col("group_name").alias("name")).filter(F.col("name").isNotNull()).distinct().withColumn("g", F.lit(True))
    j = roles.join(names, "name", "full")
    status = F.when(F.col("r") & F.col("g"), "both").when(F.col("r").isNotNull(), "role_only").otherwise("group_only")
    return j.select("name", status.alias("status"))


def password_holders(accounts: DataFrame, directory_passwords: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """(source, username, secret digest) of realm accounts of ``realm`` and directory people.

    Only a SHA-256 digest of each stored value travels further, and only as
    a grouping key: it is dropped before any result is returned.
    """
    r = (
        accounts.filter(F.col("realm") == realm)
        .select("username", F.explode("credentials").alias("c"))
        .filter((F.col("c.type") == "password") & F.col("c.value").isNotNull())
        .select(F.lit("realm").alias("source"), "username", F.sha2(F.col("c.value"), 256).alias("digest"))
    )
    d = directory_passwords.filter(F.col("value").isNotNull()).select(
        F.lit("directory").alias("source"), F.col("uid").alias("username"), F.sha2("value", 256).alias("digest")
    )
    return r.unionByName(d).distinct()


def shared_credentials(holders: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """Accounts sharing a stored password value: one row per (cluster, account).

    Cluster sizes and ids are aggregated per value first (a value shared by
    a third of all accounts is combined map-side), then joined back.
    """
    node = F.concat_ws(":", "source", "username")
    h = holders.filter(F.col("username").isNotNull()).withColumn("__node", node)
    per_value = h.groupBy("digest").agg(F.count(F.lit(1)).alias("cluster_size"), F.min("__node").alias("cluster_id"))
    shared = per_value.filter(F.col("cluster_size") >= 2)
    return (
        h.join(shared, "digest")
        .select(F.lit(realm).alias("realm"), "source", "username", "cluster_id", F.col("cluster_size").cast("int").alias("cluster_size"))
        .distinct()
    )


def _relabel(links: DataFrame, labels: DataFrame) -> DataFrame:
    """One round of ``connected_components``: (node, label, changed)."""
    tops = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
    known = labels.select("node", "label").join(tops, "label")
    near = links.join(known.select(F.col("node").alias("b"), "top"), "b").groupBy(F.col("a").alias("node")).agg(F.min("top").alias("near"))
    found = known.join(near, "node")
    own = found.select("node", F.least("top", "near").alias("new"), F.col("label").alias("old"))
    passed_on = found.select(F.col("label").alias("node"), F.col("near").alias("new"), F.lit(None).cast("string").alias("old"))
    best = own.unionByName(passed_on).groupBy("node").agg(F.min("new").alias("label"), F.max("old").alias("old"))
    return best.select("node", F.least("label", "old").alias("label"), (F.col("label") < F.col("old")).alias("changed"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the least node id of its component.

    ``edges`` has string columns (a, b).  In each round a node takes the least label that its neighbours' labels have
    themselves, and passes it on to the node it was labelled with.  Labels so travel twice as far each
    round, and a chain of n nodes ends after about log(n) rounds.  Each round is checkpointed to the session's
    checkpoint folder; the driver only learns whether it changed anything.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select("node", F.least("label", "node").alias("label")).checkpoint()
    while True:
        labels = _relabel(links, labels).checkpoint()
        if labels.filter("changed").isEmpty():
            return labels.select("node", "label")


def identity_clusters(accounts: DataFrame, people: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """Accounts of all realms and directory people linked by normalised email or shared username.

    Emails become hub nodes so an address shared by many accounts adds one
    edge per account, not one per pair.
    """
    realm_nodes = accounts.select(
        F.lit("realm").alias("source"), "realm", "username", email_norm(F.col("email")).alias("em")
    )
    dir_nodes = people.filter(F.col("uid").isNotNull()).select(
        F.lit("directory").alias("source"), F.lit(realm).alias("realm"), F.col("uid").alias("username"),
        email_norm(F.col("mail")).alias("em"),
    ).dropDuplicates(["username", "em"])
    nodes = realm_nodes.unionByName(dir_nodes).withColumn("id", F.concat_ws(":", "source", "realm", "username"))
    email_edges = nodes.filter(F.col("em").isNotNull()).select(F.col("id").alias("a"), F.concat(F.lit("\u0000email:"), "em").alias("b"))
    realm_ids = realm_nodes.filter(F.col("realm") == realm).select("username", F.concat_ws(":", F.lit("realm"), "realm", "username").alias("rid"))
    name_edges = dir_nodes.select("username", F.concat_ws(":", "source", "realm", "username").alias("a")).join(realm_ids, "username").select(
        "a", F.col("rid").alias("b")
    )
    labels = connected_components(email_edges.unionByName(name_edges))
    node_ids = nodes.select("source", "realm", "username", "id").distinct()
    labelled = node_ids.join(labels.withColumnRenamed("node", "id"), "id")
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"), F.min("id").alias("cluster_id"))
    return labelled.join(sizes.filter(F.col("cluster_size") >= 2), "label").select(
        "source", "realm", "username", "cluster_id", "cluster_size"
    )


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Accounts whose normalised email is held by at least one other account, any realm."""
    d = users.select(*ACCOUNT, email_norm(F.col("email")).alias("email_norm")).filter(F.col("email_norm").isNotNull())
    counts = d.groupBy("email_norm").agg(F.count(F.lit(1)).alias("n_accounts")).filter(F.col("n_accounts") >= 2)
    return d.join(counts, "email_norm").select(*ACCOUNT, "email_norm", "n_accounts")


def credential_hygiene(accounts: DataFrame) -> DataFrame:
    """Per latest-export account: credential count and problem flags, no values."""
    creds = accounts.select(*ACCOUNT, F.posexplode_outer("credentials").alias("i", "c"))
    pw = (F.col("c.type") == "password")
    value_digest = F.when(pw & F.col("c.value").isNotNull(), F.sha2(F.col("c.value"), 256))
    creds = creds.withColumn("__digest", value_digest)
    digests = creds.filter(F.col("__digest").isNotNull()).select("realm", "username", "__digest").distinct()
    holders = digests.groupBy("realm", "__digest").agg(F.count(F.lit(1)).alias("__holders"))
    shared = digests.join(holders.filter(F.col("__holders") >= 2), ["realm", "__digest"]).select(*ACCOUNT).distinct().withColumn(
        "__shared", F.lit(True)
    )
    per = creds.groupBy(*ACCOUNT).agg(
        F.count("c").cast("int").alias("n_credentials"),
        F.max(F.coalesce(pw & F.col("c.value").isNotNull(), F.lit(False))).alias("has_password"),
        F.max(F.coalesce(pw & is_true(F.col("c.temporary")), F.lit(False))).alias("temporary_password"),
    )
    return per.join(shared, ACCOUNT, "left").select(
        *ACCOUNT,
        "n_credentials",
        "has_password",
        "temporary_password",
        is_true(F.col("__shared")).alias("shared_password"),
        (F.col("n_credentials") == 0).alias("no_credentials"),
    )


def identity_attribute_drift(users: DataFrame, people: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """Fields that differ between a realm account of ``realm`` and its directory person."""
    r = users.filter(F.col("realm") == realm).select("username", "email", "first_name", "last_name")
    d = directory_identities(people, realm).select(
        "username", F.col("email").alias("d_email"), F.col("first_name").alias("d_first_name"), F.col("last_name").alias("d_last_name")
    )
    j = r.join(d, "username")
    rows = []
    for field, norm in (("email", email_norm_keep_empty), ("first_name", field_norm), ("last_name", field_norm)):
        same = norm(F.col(field)).eqNullSafe(norm(F.col(f"d_{field}")))
        rows.append(
            j.filter(~same).select(
                "username", F.lit(field).alias("field"), F.col(field).alias("realm_value"), F.col(f"d_{field}").alias("directory_value")
            )
        )
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def email_norm_keep_empty(col):
    """Email compared as trimmed, NFC-normalised and lower-cased text (empty stays empty)."""
    return F.lower(field_norm(col))


def tracked_state(accounts_by_export: DataFrame) -> DataFrame:
    """(export_date, realm, username, enabled, email, roles) with roles distinct, non-NULL, sorted."""
    roles = F.array_sort(F.array_distinct(F.filter(F.coalesce("realmRoles", F.array().cast("array<string>")), lambda r: r.isNotNull())))
    return accounts_by_export.select("export_date", *ACCOUNT, "enabled", "email", roles.alias("roles"))


def export_pairs(accounts_by_export: DataFrame) -> DataFrame:
    """(export_date, prev_date) for every export after the first (a handful of rows)."""
    dates = accounts_by_export.select("export_date").distinct()
    w = Window.orderBy("export_date")
    return dates.select("export_date", F.lag("export_date").over(w).alias("prev_date")).filter(F.col("prev_date").isNotNull())


def export_snapshot_diff(exported_users: DataFrame) -> DataFrame:
    """Accounts added, removed or changed between consecutive exports."""
    acc = tracked_state(export_accounts(exported_users))
    pairs = export_pairs(acc)
    later = acc.join(F.broadcast(pairs), "export_date")
    earlier = acc.withColumnRenamed("export_date", "prev_date").join(F.broadcast(pairs), "prev_date")
    cols = ["enabled", "email", "roles"]
    l = later.select("export_date", *ACCOUNT, *[F.col(c).alias(f"l_{c}") for c in cols], F.lit(True).alias("in_l"))
    e = earlier.select("export_date", *ACCOUNT, *[F.col(c).alias(f"e_{c}") for c in cols], F.lit(True).alias("in_e"))
    j = l.join(e, ["export_date", *ACCOUNT], "full")
    differs = None
    for c in cols:
        t = ~F.col(f"l_{c}").eqNullSafe(F.col(f"e_{c}"))
        differs = t if differs is None else differs | t
    change = (
        F.when(F.col("in_e").isNull(), "added").when(F.col("in_l").isNull(), "removed").when(differs, "changed")
    )
    return j.select("export_date", *ACCOUNT, change.alias("change")).filter(F.col("change").isNotNull())


def entitled_by_export(accounts: DataFrame, realms: DataFrame) -> DataFrame:
    """(export_date, realm, username) of the accounts entitled to reports in each export, from ``export_accounts`` rows."""
    users = accounts.join(realms.select("realm", F.col("enabled").alias("realm_enabled")), "realm", "left").select(
        "export_date", *ACCOUNT, "realm_enabled", "enabled", F.col("realmRoles").alias("roles")
    )
    defining = realms.select("realm", F.explode("roles.realm.name").alias("role")).filter(F.col("role") == REPORT_ROLE).select("realm").distinct()
    return (
        users.filter(is_active(F.col("enabled"), F.col("realm_enabled")))
        .filter(F.coalesce(F.array_contains("roles", REPORT_ROLE), F.lit(False)))
        .join(defining, "realm", "left_semi")
        .select("export_date", *ACCOUNT)
    )


def entitlement_changes(exported_users: DataFrame, realms: DataFrame) -> DataFrame:
    """Accounts that gained or lost report entitlement between consecutive exports."""
    acc = export_accounts(exported_users)
    ent = entitled_by_export(acc, realms)
    pairs = export_pairs(acc)
    later = ent.join(F.broadcast(pairs), "export_date").withColumn("in_l", F.lit(True)).drop("prev_date")
    earlier = ent.withColumnRenamed("export_date", "prev_date").join(F.broadcast(pairs), "prev_date").withColumn("in_e", F.lit(True)).drop("prev_date")
    j = later.join(earlier, ["export_date", *ACCOUNT], "full")
    change = F.when(F.col("in_e").isNull(), "gained").when(F.col("in_l").isNull(), "lost")
    return j.select("export_date", *ACCOUNT, change.alias("change")).filter(F.col("change").isNotNull())


def served_without_entitlement(requests: DataFrame, exported_users: DataFrame, realms: DataFrame) -> DataFrame:
    """Report requests answered with success although the account was not entitled at that time.

    The export in force is the latest one dated no later than the request, or the first one for earlier requests.
    An account's entitled exports travel as one short list of dates, so each request meets one row, not one
    per export.  Lists are repeated under ``SPREAD`` numbers, of which each request draws one, so that the
    requests of one busy account are shared among as many tasks.
    """
    day = F.to_date("exported_at")
    exports = exported_users.agg(F.array_sort(F.collect_set(day)).alias("exports"))
    entitled = (
        entitled_by_export(export_accounts(exported_users), realms).groupBy(*ACCOUNT)
        .agg(F.collect_set("export_date").alias("entitled"))
        .withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    )
    asked = F.to_date("ts")
    in_force = F.coalesce(F.array_max(F.filter("exports", lambda d: d <= asked)), F.get("exports", F.lit(0)))
    served = (
        requests.filter(F.col("status").between(200, 299)).select("request_id", "ts", *ACCOUNT, "client_id", "status")
        .crossJoin(F.broadcast(exports)).withColumn("export_date", in_force).drop("exports")
        .withColumn("spread", F.pmod(F.xxhash64("request_id"), F.lit(SPREAD)).cast("int"))
    )
    return (
        served.join(entitled, [*ACCOUNT, "spread"], "left")
        .filter(~F.coalesce(F.array_contains("entitled", F.col("export_date")), F.lit(False)))
        .select(
            "request_id", "ts", *ACCOUNT, "client_id", "status", "export_date",
            F.array_max(F.filter("entitled", lambda d: d < F.col("export_date"))).alias("last_entitled"),
        )
    )


def deleted_accounts(exported_users: DataFrame) -> DataFrame:
    """(realm, username) of accounts that some export holds and the latest one does not."""
    day = F.to_date("exported_at")
    latest = exported_users.agg(F.max(day).alias("latest"))
    seen = exported_users.groupBy(*ACCOUNT).agg(F.max(day).alias("last_day"))
    return seen.join(F.broadcast(latest), F.col("last_day") < F.col("latest")).select(*ACCOUNT)


def realm_summary(realms, users, active, entitled, clients, dedup) -> DataFrame:
    """One line per realm: accounts, active, entitled, clients, events and value."""

    def count_by_realm(df, name):
        return df.groupBy("realm").agg(F.count(F.lit(1)).alias(name))

    ev = dedup.join(realms.select("realm"), "realm", "left_semi").groupBy("realm").agg(
        F.count(F.lit(1)).alias("n_events"), decimal_total(F.col("value")).alias("total_value")
    )
    out = realms.select("realm", is_true(F.col("enabled")).alias("enabled"))
    for df in (
        count_by_realm(users, "n_accounts"),
        count_by_realm(active, "n_active"),
        count_by_realm(entitled, "n_entitled"),
        count_by_realm(clients, "n_clients"),
        ev,
    ):
        out = out.join(df, "realm", "left")
    return out.select(
        "realm",
        "enabled",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_accounts", "n_active", "n_entitled", "n_clients", "n_events")],
        F.coalesce("total_value", F.lit(0.0)).alias("total_value"),
    )


def access_review(entitled: DataFrame, events: DataFrame, requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Review sheet per entitled account: grant sources, last activity, denied requests."""
    ev = events.join(entitled.select(*ACCOUNT), ACCOUNT, "left_semi").groupBy(*ACCOUNT).agg(
        F.countDistinct("event_id").alias("n_events"), F.max("ts").alias("last_event_ts")
    )
    rq = (
        requests.select("request_id", *ACCOUNT, "ts")
        .join(entitled.select(*ACCOUNT), ACCOUNT, "left_semi")
        .join(decisions.select("request_id", "decision"), "request_id", "left")
        .groupBy(*ACCOUNT)
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.max("ts").alias("last_request_ts"),
            F.sum((F.col("decision") != "allow").cast("long")).alias("n_denied"),
        )
    )
    return entitled.join(ev, ACCOUNT, "left").join(rq, ACCOUNT, "left").select(
        *ACCOUNT,
        "via_realm",
        "via_directory",
        F.coalesce("n_events", F.lit(0)).alias("n_events"),
        "last_event_ts",
        F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
        "last_request_ts",
        F.coalesce("n_denied", F.lit(0)).alias("n_denied"),
    )


def dormant_accounts(active: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """Active accounts with no event in the last ``days`` days before the feed's latest arrival."""
    ref = events.agg(F.max("received_at").alias("__r"))
    ev = events.select(*ACCOUNT, "ts").join(active.select(*ACCOUNT), ACCOUNT, "left_semi").join(F.broadcast(ref), how="inner")
    ev = ev.filter(F.col("ts") <= F.col("__r"))
    recent = F.col("ts") >= F.col("__r") - F.expr(f"INTERVAL {days} DAYS")
    per = ev.groupBy(*ACCOUNT).agg(F.max("ts").alias("last_ts"), F.max(recent).alias("__recent"))
    return active.join(per, ACCOUNT, "left").filter(~is_true(F.col("__recent"))).select(*ACCOUNT, "last_ts")


def orphan_usage(events: DataFrame, exported_users: DataFrame) -> DataFrame:
    """Usage under (realm, username) pairs that no export holds, with a near-match hint."""
    known = exported_users.select(*ACCOUNT).distinct()
    ev = events.filter(F.col("username").isNotNull()).join(known, ACCOUNT, "left_anti")
    per = ev.groupBy(*ACCOUNT).agg(
        F.countDistinct("event_id").alias("n_events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    norm_known = known.select(
        F.lower(F.trim("realm")).alias("__nr"), F.lower(F.trim("username")).alias("__nu")
    ).distinct().withColumn("close_match", F.lit(True))
    j = per.join(
        norm_known, (F.lower(F.trim(per["realm"])) == norm_known["__nr"]) & (F.lower(F.trim(per["username"])) == norm_known["__nu"]), "left"
    )
    return j.select(*ACCOUNT, "n_events", "first_ts", "last_ts", is_true(F.col("close_match")).alias("close_match"))


def realm_entitlement(users: DataFrame, realms: DataFrame) -> DataFrame:
    return report_entitlement(users, realms)


# Reference SQL (DuckDB dialect) over the input tables.
EXPORTS_SQL = """
e AS (SELECT *, CAST(exported_at AS DATE) AS day FROM exported_users),
one AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY day, realm, username ORDER BY exported_at DESC, id) = 1),
steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM e))
"""

EXPORT_SNAPSHOT_DIFF_SQL = f"""
WITH {EXPORTS_SQL},
state AS (
  SELECT day, realm, username, enabled, email,
         list_sort(list_distinct(coalesce(list_filter(realmRoles, lambda r: r IS NOT NULL), []))) AS roles FROM one),
now_ AS (SELECT s.*, before FROM state s JOIN steps USING (day) WHERE before IS NOT NULL),
old_ AS (SELECT s.* EXCLUDE (day), t.day AS next_day FROM state s JOIN steps t ON t.before = s.day)
SELECT coalesce(n.day, o.next_day) AS export_date, coalesce(n.realm, o.realm) AS realm, coalesce(n.username, o.username) AS username,
       CASE WHEN o.realm IS NULL THEN 'added' WHEN n.realm IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM now_ n FULL JOIN old_ o ON n.day = o.next_day AND n.realm = o.realm AND n.username = o.username
WHERE o.realm IS NULL OR n.realm IS NULL OR n.enabled IS DISTINCT FROM o.enabled OR n.email IS DISTINCT FROM o.email OR n.roles <> o.roles
"""

ENTITLEMENT_CHANGES_SQL = f"""
WITH {EXPORTS_SQL},
ent AS (
  SELECT a.day, a.realm, a.username FROM one a JOIN realms r ON r.realm = a.realm
  WHERE a.enabled AND r.enabled AND list_contains(a.realmRoles, 'prothetic_user')
    AND list_contains([x.name FOR x IN r.roles.realm], 'prothetic_user'))
SELECT day AS export_date, realm, username, 'gained' AS change FROM ent JOIN steps USING (day)
WHERE before IS NOT NULL AND (before, realm, username) NOT IN (SELECT day, realm, username FROM ent)
UNION ALL
SELECT t.day, realm, username, 'lost' FROM ent JOIN steps t ON t.before = ent.day
WHERE (t.day, realm, username) NOT IN (SELECT day, realm, username FROM ent)
"""

CREDENTIAL_HYGIENE_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL},
c AS (SELECT realm, username, unnest(credentials) AS c FROM acc),
held AS (SELECT DISTINCT realm, username, c.value AS value FROM c WHERE c.type = 'password' AND c.value IS NOT NULL),
shared AS (SELECT realm, value FROM held GROUP BY ALL HAVING count(*) > 1)
SELECT realm, username, CAST(coalesce(len(credentials), 0) AS INTEGER) AS n_credentials,
       (realm, username) IN (SELECT realm, username FROM held) AS has_password,
       (realm, username) IN (SELECT realm, username FROM c WHERE c.type = 'password' AND c.temporary) AS temporary_password,
       (realm, username) IN (SELECT realm, username FROM held JOIN shared USING (realm, value)) AS shared_password,
       coalesce(len(credentials), 0) = 0 AS no_credentials
FROM acc
"""

DUPLICATE_ACCOUNTS_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL},
n AS (SELECT realm, username, lower(nfc_normalize(trim(email))) AS email_norm FROM acc)
SELECT *, count(*) OVER (PARTITION BY email_norm) AS n_accounts FROM n WHERE email_norm <> ''
QUALIFY n_accounts > 1
"""

REALM_SUMMARY_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL},
dedup AS (SELECT DISTINCT ON (event_id) * FROM usage_events ORDER BY event_id, received_at),
a AS (
  SELECT a.*, coalesce(a.enabled AND r.enabled, false) AS active FROM acc a JOIN realms r ON r.realm = a.realm)
SELECT r.realm, coalesce(r.enabled, false) AS enabled,
       (SELECT count(*) FROM a WHERE a.realm = r.realm) AS n_accounts,
       (SELECT count(*) FROM a WHERE a.realm = r.realm AND active) AS n_active,
       (SELECT count(*) FROM a WHERE a.realm = r.realm AND active AND list_contains(realmRoles, 'prothetic_user')
         AND (a.realm, 'prothetic_user') IN (SELECT realm, role FROM defined)) AS n_entitled,
       (SELECT count(DISTINCT c.clientId) FROM (SELECT realm, unnest(clients) AS c FROM realms) x WHERE x.realm = r.realm) AS n_clients,
       (SELECT count(*) FROM dedup d WHERE d.realm = r.realm) AS n_events,
       (SELECT CAST(coalesce(sum(CAST(value AS DECIMAL(18, 2))), 0) AS DOUBLE) FROM dedup d WHERE d.realm = r.realm) AS total_value
FROM realms r
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL},
active AS (SELECT a.realm, a.username FROM acc a JOIN realms r ON r.realm = a.realm WHERE a.enabled AND r.enabled),
last_ AS (SELECT realm, username, max(ts) AS last_ts FROM usage_events WHERE ts <= (SELECT max(received_at) FROM usage_events) GROUP BY ALL)
SELECT a.realm, a.username, l.last_ts FROM active a LEFT JOIN last_ l ON l.realm = a.realm AND l.username = a.username
WHERE coalesce(l.last_ts < (SELECT max(received_at) FROM usage_events) - INTERVAL 30 DAY, true)
"""

ORPHAN_USAGE_SQL = """
SELECT u.realm, u.username, count(DISTINCT event_id) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts,
       EXISTS (SELECT 1 FROM exported_users e WHERE lower(trim(e.realm)) = lower(trim(u.realm))
                 AND lower(trim(e.username)) = lower(trim(u.username))) AS close_match
FROM usage_events u
WHERE u.username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exported_users e WHERE e.realm = u.realm AND e.username = u.username)
GROUP BY u.realm, u.username
"""

SERVED_WITHOUT_ENTITLEMENT_SQL = """
WITH e AS (SELECT *, CAST(exported_at AS DATE) AS d FROM exported_users),
acc AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY d, realm, username ORDER BY exported_at DESC, id) = 1),
ent AS (
  SELECT a.d, a.realm, a.username FROM acc a JOIN realms r ON r.realm = a.realm
  WHERE a.enabled AND r.enabled AND list_contains(a.realmRoles, 'prothetic_user')
    AND list_contains([x.name FOR x IN r.roles.realm], 'prothetic_user')),
served AS (
  SELECT *, coalesce((SELECT max(d) FROM e WHERE d <= CAST(q.ts AS DATE)), (SELECT min(d) FROM e)) AS export_date
  FROM report_requests q WHERE status BETWEEN 200 AND 299)
SELECT s.request_id, s.ts, s.realm, s.username, s.client_id, s.status, s.export_date, max(ent.d) AS last_entitled
FROM served s LEFT JOIN ent ON ent.realm = s.realm AND ent.username = s.username AND ent.d <= s.export_date
GROUP BY ALL HAVING coalesce(max(ent.d) < s.export_date, true)
"""
