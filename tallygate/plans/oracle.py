"""DuckDB SQL that states what each query returns, keyed by query name.

Each statement runs over views named like the input tables.  The tests run
both sides over the same tables and compare the rows.
"""

from __future__ import annotations

from tallygate.operators import access, identity, reports, requests, usage, weblog

ORACLE_SQL = {
    "realm_users": identity.REALM_USERS_SQL,
    "realm_roles": identity.REALM_ROLES_SQL,
    "realm_clients": identity.REALM_CLIENTS_SQL,
    "active_users": identity.ACTIVE_USERS_SQL,
    "user_roles": identity.USER_ROLES_SQL,
    "report_entitlement": identity.REPORT_ENTITLEMENT_SQL,
    "token_gate": requests.TOKEN_GATE_SQL,
    "request_outcome": requests.REQUEST_OUTCOME_SQL,
    "client_allowlist": requests.CLIENT_ALLOWLIST_SQL,
    "request_authorization": requests.REQUEST_AUTHORIZATION_SQL,
    "export_snapshot_diff": access.EXPORT_SNAPSHOT_DIFF_SQL,
    "entitlement_changes": access.ENTITLEMENT_CHANGES_SQL,
    "credential_hygiene": access.CREDENTIAL_HYGIENE_SQL,
    "duplicate_accounts": access.DUPLICATE_ACCOUNTS_SQL,
    "realm_summary": access.REALM_SUMMARY_SQL,
    "dormant_accounts": access.DORMANT_ACCOUNTS_SQL,
    "orphan_usage": access.ORPHAN_USAGE_SQL,
    "role_usage_matrix": usage.ROLE_USAGE_MATRIX_SQL,
    "usage_trend_forecast": usage.USAGE_TREND_FORECAST_SQL,
    "served_without_entitlement": access.SERVED_WITHOUT_ENTITLEMENT_SQL,
    "request_error_rates": requests.REQUEST_ERROR_RATES_SQL,
    "token_reuse": requests.TOKEN_REUSE_SQL,
    "failed_auth_bursts": requests.FAILED_AUTH_BURSTS_SQL,
    "usage_dedup": usage.USAGE_DEDUP_SQL,
    "usage_rollup": usage.USAGE_ROLLUP_SQL,
    "user_sessions": usage.USER_SESSIONS_SQL,
    "daily_active_users": usage.DAILY_ACTIVE_USERS_SQL,
    "top_users_monthly": usage.TOP_USERS_MONTHLY_SQL,
    "retention_cohorts": usage.RETENTION_COHORTS_SQL,
    "usage_moving_average": usage.USAGE_MOVING_AVERAGE_SQL,
    "user_activity_profile": usage.USER_ACTIVITY_PROFILE_SQL,
    "realm_usage_summary": usage.REALM_USAGE_SUMMARY_SQL,
    "report_popularity": reports.REPORT_POPULARITY_SQL,
    "related_reports": reports.RELATED_REPORTS_SQL,
    "late_event_report": usage.LATE_EVENT_REPORT_SQL,
    "duplicate_event_report": usage.DUPLICATE_EVENT_REPORT_SQL,
    "usage_report": usage.USAGE_REPORT_SQL,
    "cors_check": weblog.CORS_CHECK_SQL,
    "route_resolution": weblog.ROUTE_RESOLUTION_SQL,
    "broken_links": weblog.BROKEN_LINKS_SQL,
    "top_uris": weblog.TOP_URIS_SQL,
    "visitor_sessions": weblog.VISITOR_SESSIONS_SQL,
}
