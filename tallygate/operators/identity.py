"""Realm exports: accounts, role catalogs, clients, grants and report entitlement.

``exported_users`` holds one row per account per monthly export.  An export
is the set of rows sharing one calendar date of ``exported_at``; within an
export exact repeats count once and, for several rows of one account, the
greatest ``exported_at`` then the least ``id`` wins.  Names compare exactly.
Access fails closed: a NULL flag counts as false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The role that entitles an account to usage reports, spelled as in the realm.
REPORT_ROLE = "prothetic_user"
# The realm the directory is federated into.
DIRECTORY_REALM = "reports"

ACCOUNT_COLUMNS = ["realm", "username", "realm_enabled", "enabled", "email", "first_name", "last_name", "roles"]


def export_accounts(exported_users: DataFrame) -> DataFrame:
    """One row per (export_date, realm, username), chosen by the export rules."""
    d = exported_users.withColumn("export_date", F.to_date("exported_at"))
    w = Window.partitionBy("export_date", "realm", "username").orderBy(F.col("exported_at").desc(), F.col("id").asc())
    return d.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def latest_export_rows(exported_users: DataFrame) -> DataFrame:
    """Rows of the latest export (greatest ``exported_at`` date), repeats kept."""
    d = exported_users.withColumn("export_date", F.to_date("exported_at"))
    latest = d.agg(F.max("export_date").alias("__latest"))
    return d.join(F.broadcast(latest), F.col("export_date") == F.col("__latest")).drop("__latest")


def latest_accounts(exported_users: DataFrame) -> DataFrame:
    """One raw row per account of the latest export."""
    rows = latest_export_rows(exported_users).drop("export_date")
    return export_accounts(rows)


def realm_flags(realms: DataFrame) -> DataFrame:
    """(realm, realm_enabled) per realm, the flag as stored."""
    return realms.select("realm", F.col("enabled").alias("realm_enabled"))


def realm_users(realms: DataFrame, exported_users: DataFrame) -> DataFrame:
    """Latest export flattened to one row per account, with realm state and roles.

    Profile values are copied unchanged; no credential appears.
    """
    accounts = latest_accounts(exported_users)
    return accounts.join(realm_flags(realms), "realm", "left").select(
        "realm",
        "username",
        "realm_enabled",
        "enabled",
        "email",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("realmRoles").alias("roles"),
    )


def realm_roles(realms: DataFrame) -> DataFrame:
    """Role catalog: distinct (realm, role, description), NULL names skipped."""
    return (
        realms.select("realm", F.explode("roles.realm").alias("r"))
        .select("realm", F.col("r.name").alias("role"), F.col("r.description").alias("description"))
        .filter(F.col("role").isNotNull())
        .distinct()
    )


def defined_roles(realms: DataFrame) -> DataFrame:
    """Distinct (realm, role) names each realm defines."""
    return realm_roles(realms).select("realm", "role").distinct()


def realm_clients(realms: DataFrame) -> DataFrame:
    """Login clients: one row per (realm, client_id), the first listed element winning."""
    c = realms.select("realm", F.posexplode("clients").alias("pos", "c")).filter(F.col("c.clientId").isNotNull())
    first = c.groupBy("realm", F.col("c.clientId").alias("client_id")).agg(F.min_by("c", "pos").alias("c"))
    return first.select(
        "realm",
        "client_id",
        is_true(F.col("c.enabled")).alias("enabled"),
        F.when(is_true(F.col("c.bearerOnly")), "bearer_only")
        .when(is_true(F.col("c.publicClient")), "public")
        .otherwise("confidential")
        .alias("kind"),
        is_true(F.col("c.directAccessGrantsEnabled")).alias("direct_grants"),
        F.col("c.redirectUris").alias("redirect_uris"),
        F.col("c.webOrigins").alias("web_origins"),
        is_true(F.col("c.bearerOnly")).alias("bearer_only"),
    )


def is_true(col):
    """A flag that is true; NULL counts as false."""
    return F.coalesce(col, F.lit(False))


def is_active(enabled, realm_enabled):
    """Both flags true; NULL fails closed."""
    return F.coalesce(enabled, F.lit(False)) & F.coalesce(realm_enabled, F.lit(False))


def active_users(users: DataFrame) -> DataFrame:
    """Enabled accounts of enabled realms, from ``realm_users`` rows."""
    return users.filter(is_active(F.col("enabled"), F.col("realm_enabled"))).select("realm", "username")


def user_roles(users: DataFrame, realms: DataFrame) -> DataFrame:
    """Distinct grants (realm, username, role, role_defined) of ``realm_users`` rows."""
    grants = (
        users.select("realm", "username", F.explode("roles").alias("role"))
        .filter(F.col("role").isNotNull())
        .distinct()
    )
    defined = defined_roles(realms).withColumn("role_defined", F.lit(True))
    return grants.join(defined, ["realm", "role"], "left").select(
        "realm", "username", "role", F.coalesce("role_defined", F.lit(False)).alias("role_defined")
    )


def report_entitlement(users: DataFrame, realms: DataFrame, role: str = REPORT_ROLE) -> DataFrame:
    """Active accounts holding ``role`` exactly, in realms that define ``role`` exactly."""
    defining = defined_roles(realms).filter(F.col("role") == role).select("realm")
    return (
        users.filter(is_active(F.col("enabled"), F.col("realm_enabled")))
        .filter(F.coalesce(F.array_contains("roles", role), F.lit(False)))
        .join(defining, "realm", "left_semi")
        .select("realm", "username")
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the operators above against a plain relational statement.
LATEST_ACCOUNTS_SQL = """
d AS (SELECT *, CAST(exported_at AS DATE) AS export_date FROM exported_users),
acc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY realm, username ORDER BY exported_at DESC, id ASC) AS rn
    FROM d WHERE export_date = (SELECT max(export_date) FROM d))
  WHERE rn = 1),
defined AS (SELECT DISTINCT realm, r.name AS role FROM (SELECT realm, unnest(roles.realm) AS r FROM realms) WHERE r.name IS NOT NULL)
"""

REALM_USERS_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}
SELECT a.realm, a.username, r.enabled AS realm_enabled, a.enabled, a.email,
       a.firstName AS first_name, a.lastName AS last_name, a.realmRoles AS roles
FROM acc a LEFT JOIN realms r ON r.realm = a.realm
"""

ACTIVE_USERS_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}
SELECT a.realm, a.username FROM acc a JOIN realms r ON r.realm = a.realm
WHERE coalesce(a.enabled, false) AND coalesce(r.enabled, false)
"""

USER_ROLES_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL},
g AS (SELECT DISTINCT realm, username, role FROM (SELECT realm, username, unnest(realmRoles) AS role FROM acc) WHERE role IS NOT NULL)
SELECT g.realm, g.username, g.role,
       EXISTS (SELECT 1 FROM defined d WHERE d.realm = g.realm AND d.role = g.role) AS role_defined
FROM g
"""

REPORT_ENTITLEMENT_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}
SELECT a.realm, a.username FROM acc a JOIN realms r ON r.realm = a.realm
WHERE coalesce(a.enabled, false) AND coalesce(r.enabled, false)
  AND coalesce(list_contains(a.realmRoles, 'prothetic_user'), false)
  AND EXISTS (SELECT 1 FROM defined d WHERE d.realm = a.realm AND d.role = 'prothetic_user')
"""

REALM_ROLES_SQL = """
SELECT DISTINCT realm, r.name AS role, r.description AS description
FROM (SELECT realm, unnest(roles.realm) AS r FROM realms) WHERE r.name IS NOT NULL
"""

REALM_CLIENTS_SQL = """
WITH c AS (SELECT realm, unnest(clients) AS c, generate_subscripts(clients, 1) AS pos FROM realms),
f AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY realm, c.clientId ORDER BY pos) AS rn FROM c WHERE c.clientId IS NOT NULL) WHERE rn = 1)
SELECT realm, c.clientId AS client_id, coalesce(c.enabled, false) AS enabled,
       CASE WHEN coalesce(c.bearerOnly, false) THEN 'bearer_only' WHEN coalesce(c.publicClient, false) THEN 'public'
            ELSE 'confidential' END AS kind,
       coalesce(c.directAccessGrantsEnabled, false) AS direct_grants,
       c.redirectUris AS redirect_uris, c.webOrigins AS web_origins
FROM f
"""
