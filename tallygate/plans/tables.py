"""Named queries over a folder of input tables.

Every function takes ``(spark, base)``, where ``base`` is the folder that
holds the input tables (``<base>/<table>.parquet``), and returns a lazy
DataFrame.  They wire the input readers into the operators; nothing runs
until an action is called on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators import access, approx, directory, identity, models, reports, requests, usage, weblog
from tallygate.sources.ldif import ldif_scan as _ldif_scan
from tallygate.sources.tables import Tables


# ------------------------------------------------------------------ realm side
def realm_users(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return identity.realm_users(t.realms, t.exported_users)


def realm_roles(spark: SparkSession, base: str) -> DataFrame:
    return identity.realm_roles(Tables(spark, base).realms)


def realm_clients(spark: SparkSession, base: str) -> DataFrame:
    return identity.realm_clients(Tables(spark, base).realms).drop("bearer_only")


def active_users(spark: SparkSession, base: str) -> DataFrame:
    return identity.active_users(realm_users(spark, base))


def user_roles(spark: SparkSession, base: str) -> DataFrame:
    return identity.user_roles(realm_users(spark, base), Tables(spark, base).realms)


def report_entitlement(spark: SparkSession, base: str) -> DataFrame:
    return identity.report_entitlement(realm_users(spark, base), Tables(spark, base).realms)


def export_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    return access.export_snapshot_diff(Tables(spark, base).exported_users)


def entitlement_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return access.entitlement_changes(t.exported_users, t.realms)


def credential_hygiene(spark: SparkSession, base: str) -> DataFrame:
    return access.credential_hygiene(identity.latest_accounts(Tables(spark, base).exported_users))


def duplicate_accounts(spark: SparkSession, base: str) -> DataFrame:
    return access.duplicate_accounts(realm_users(spark, base))


# ------------------------------------------------------------------ directory
def _directory(spark: SparkSession, base: str, d: directory.Directory | None = None) -> directory.Directory:
    return d if d is not None else directory.Directory(Tables(spark, base).ldif_lines)


def ldif_scan(spark: SparkSession, base: str) -> DataFrame:
    return _ldif_scan(Tables(spark, base).ldif_lines)


def directory_entries(spark: SparkSession, base: str) -> DataFrame:
    return _directory(spark, base).entries()


def dn_parts(spark: SparkSession, base: str) -> DataFrame:
    return _directory(spark, base).dn_parts()


def directory_people(spark: SparkSession, base: str) -> DataFrame:
    return _directory(spark, base).people()


def directory_groups(spark: SparkSession, base: str) -> DataFrame:
    return _directory(spark, base).group_rows()


def group_members(spark: SparkSession, base: str) -> DataFrame:
    return _directory(spark, base).group_members()


def dangling_members(spark: SparkSession, base: str) -> DataFrame:
    return _directory(spark, base).dangling_members()


def directory_tree(spark: SparkSession, base: str) -> DataFrame:
    return _directory(spark, base).tree()


def naming_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return _directory(spark, base).naming_mismatch()


def group_roles(spark: SparkSession, base: str) -> DataFrame:
    return directory.group_roles(_directory(spark, base).group_members(), Tables(spark, base).realms)


def nested_group_closure(spark: SparkSession, base: str, d: directory.Directory | None = None) -> DataFrame:
    d = _directory(spark, base, d)
    return directory.nested_group_closure(d.group_rows(), d.people())


def effective_group_grants(spark: SparkSession, base: str, d: directory.Directory | None = None) -> DataFrame:
    return directory.effective_group_grants(nested_group_closure(spark, base, d), Tables(spark, base).realms)


# ------------------------------------------------------------ both stores
def identity_union(spark: SparkSession, base: str, d: directory.Directory | None = None) -> DataFrame:
    t = Tables(spark, base)
    return access.identity_union(realm_users(spark, base), _directory(spark, base, d).people(), t.realms)


def entitlement(spark: SparkSession, base: str, d: directory.Directory | None = None) -> DataFrame:
    """Accounts entitled to reports through realm grants or nested directory groups."""
    d = _directory(spark, base, d)
    return access.entitlement(identity_union(spark, base, d), user_roles(spark, base), effective_group_grants(spark, base, d))


def credential_inventory(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return access.credential_inventory(identity.latest_accounts(t.exported_users), _directory(spark, base).credentials())


def role_group_diff(spark: SparkSession, base: str, d: directory.Directory | None = None) -> DataFrame:
    return access.role_group_diff(Tables(spark, base).realms, _directory(spark, base, d).group_rows())


def shared_credentials(spark: SparkSession, base: str, d: directory.Directory | None = None) -> DataFrame:
    t = Tables(spark, base)
    holders = access.password_holders(identity.latest_accounts(t.exported_users), _directory(spark, base, d).credentials())
    return access.shared_credentials(holders)


def identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return access.identity_clusters(identity.latest_accounts(t.exported_users), _directory(spark, base).people())


def identity_attribute_drift(spark: SparkSession, base: str) -> DataFrame:
    return access.identity_attribute_drift(realm_users(spark, base), _directory(spark, base).people())


# ------------------------------------------------------------------ usage
def usage_dedup(spark: SparkSession, base: str) -> DataFrame:
    return usage.usage_dedup(Tables(spark, base).usage_events)


def kept_events(spark: SparkSession, base: str, *more: str) -> DataFrame:
    """Kept events with the columns that every usage query needs, and ``more``."""
    columns = ["ts", "realm", "username", "event_type", "value", *more]
    return usage.kept_events(Tables(spark, base).usage_events, columns=columns)


def usage_report(spark: SparkSession, base: str, grain: str = "day", start=None, end=None) -> DataFrame:
    dedup = usage.usage_dedup(Tables(spark, base).usage_events, ["ts", "realm", "username", "event_type", "value"])
    return usage.usage_report(dedup, report_entitlement(spark, base), grain, start, end)


def usage_rollup(spark: SparkSession, base: str) -> DataFrame:
    return usage.usage_rollup(kept_events(spark, base))


def top_users_monthly(spark: SparkSession, base: str) -> DataFrame:
    return usage.top_users_monthly(kept_events(spark, base))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return usage.user_sessions(kept_events(spark, base))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return usage.daily_active_users(kept_events(spark, base))


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return usage.retention_cohorts(kept_events(spark, base))


def usage_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return usage.usage_moving_average(kept_events(spark, base))


def usage_spikes(spark: SparkSession, base: str) -> DataFrame:
    return usage.usage_spikes(kept_events(spark, base))


def role_usage_matrix(spark: SparkSession, base: str) -> DataFrame:
    return usage.role_usage_matrix(kept_events(spark, base), user_roles(spark, base))


def user_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    return usage.user_activity_profile(kept_events(spark, base))


def report_funnel(spark: SparkSession, base: str) -> DataFrame:
    return usage.report_funnel(kept_events(spark, base))


def realm_usage_summary(spark: SparkSession, base: str) -> DataFrame:
    return usage.realm_usage_summary(kept_events(spark, base))


def client_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    return usage.client_daily_usage(kept_events(spark, base, "client_id"), Tables(spark, base).realms)


def report_popularity(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_popularity(reports.report_events(Tables(spark, base).usage_events))


def related_reports(spark: SparkSession, base: str) -> DataFrame:
    return reports.related_reports(reports.report_events(Tables(spark, base).usage_events))


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    return usage.late_event_report(usage.usage_dedup(Tables(spark, base).usage_events, ["ts", "received_at"]))


def duplicate_event_report(spark: SparkSession, base: str) -> DataFrame:
    return usage.duplicate_event_report(Tables(spark, base).usage_events)


def props_extraction(spark: SparkSession, base: str) -> DataFrame:
    return approx.props_extraction(usage_dedup(spark, base))


def props_key_profile(spark: SparkSession, base: str) -> DataFrame:
    return approx.props_key_profile(usage_dedup(spark, base))


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_active_users(kept_events(spark, base))


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_value_quantiles(kept_events(spark, base))


def approx_heavy_users(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_heavy_users(usage.usage_dedup(Tables(spark, base).usage_events, ["realm", "username"]))


def stratified_event_sample(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return approx.stratified_event_sample(usage_dedup(spark, base), seed=seed)


def usage_trend_forecast(spark: SparkSession, base: str) -> DataFrame:
    return models.usage_trend_forecast(kept_events(spark, base))


def usage_anomaly_model(spark: SparkSession, base: str) -> DataFrame:
    return models.usage_anomaly_model(kept_events(spark, base))


def user_usage_segments(spark: SparkSession, base: str) -> DataFrame:
    return models.user_usage_segments(kept_events(spark, base))


def realm_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    users = realm_users(spark, base)
    clients = identity.realm_clients(t.realms)
    return access.realm_summary(
        t.realms, users, identity.active_users(users), identity.report_entitlement(users, t.realms), clients,
        usage.usage_dedup(t.usage_events, ["realm", "value"]),
    )


def dormant_accounts(spark: SparkSession, base: str) -> DataFrame:
    return access.dormant_accounts(active_users(spark, base), Tables(spark, base).usage_events)


def orphan_usage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return access.orphan_usage(t.usage_events, t.exported_users)


# ------------------------------------------------------------------ requests
def token_gate(spark: SparkSession, base: str) -> DataFrame:
    return requests.token_gate(Tables(spark, base).report_requests)


def request_outcome(spark: SparkSession, base: str) -> DataFrame:
    return requests.request_outcome(Tables(spark, base).report_requests)


def request_authorization(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    users = realm_users(spark, base)
    return requests.request_authorization(
        t.report_requests, t.realms, identity.realm_clients(t.realms), users, identity.report_entitlement(users, t.realms)
    )


def served_without_entitlement(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return access.served_without_entitlement(t.report_requests, t.exported_users, t.realms)


def client_allowlist(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return requests.client_allowlist(t.report_requests, identity.realm_clients(t.realms))


def request_error_rates(spark: SparkSession, base: str) -> DataFrame:
    return requests.request_error_rates(Tables(spark, base).report_requests)


def token_reuse(spark: SparkSession, base: str) -> DataFrame:
    return requests.token_reuse(Tables(spark, base).report_requests)


def failed_auth_bursts(spark: SparkSession, base: str, min_count: int = 20) -> DataFrame:
    t = Tables(spark, base)
    denied_ids = request_authorization(spark, base).filter(F.col("decision") != "allow").select("request_id")
    denied = t.report_requests.join(denied_ids, "request_id", "left_semi")
    return requests.failed_auth_bursts(denied, min_count)


def request_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return requests.request_latency_quantiles(Tables(spark, base).report_requests)


def access_review(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return access.access_review(entitlement(spark, base), t.usage_events, t.report_requests, request_authorization(spark, base))


# ------------------------------------------------------------------ web log
def cors_check(spark: SparkSession, base: str) -> DataFrame:
    return weblog.cors_check(Tables(spark, base).access_log)


def route_resolution(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return weblog.route_resolution(t.access_log, t.site_files)


def broken_links(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return weblog.broken_links(t.access_log, route_resolution(spark, base))


def top_uris(spark: SparkSession, base: str) -> DataFrame:
    return weblog.top_uris(Tables(spark, base).access_log)


def visitor_sessions(spark: SparkSession, base: str) -> DataFrame:
    return weblog.visitor_sessions(Tables(spark, base).access_log)


def approx_distinct_visitors(spark: SparkSession, base: str) -> DataFrame:
    return weblog.approx_distinct_visitors(Tables(spark, base).access_log)
