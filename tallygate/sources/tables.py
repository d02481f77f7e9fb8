"""Fixed schemas of the input tables and readers that enforce them.

Schemas are declared, never inferred: identity exports in particular are
sparse documents whose inferred shape would change with the files read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

REALMS_DDL = """
realm STRING, enabled BOOLEAN, displayName STRING,
roles STRUCT<realm: ARRAY<STRUCT<name: STRING, description: STRING>>>,
clients ARRAY<STRUCT<clientId: STRING, enabled: BOOLEAN, publicClient: BOOLEAN,
  redirectUris: ARRAY<STRING>, webOrigins: ARRAY<STRING>, directAccessGrantsEnabled: BOOLEAN,
  clientAuthenticatorType: STRING, bearerOnly: BOOLEAN>>,
exported_at TIMESTAMP_NTZ
"""

EXPORTED_USERS_DDL = """
id STRING, realm STRING, username STRING, enabled BOOLEAN, email STRING,
firstName STRING, lastName STRING, createdTimestamp BIGINT,
credentials ARRAY<STRUCT<type: STRING, value: STRING, temporary: BOOLEAN>>,
realmRoles ARRAY<STRING>, exported_at TIMESTAMP_NTZ
"""

LDIF_LINES_DDL = "file STRING, line_no BIGINT, line STRING"

USAGE_EVENTS_DDL = """
event_id BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, realm STRING, username STRING,
client_id STRING, session_id STRING, event_type STRING, value DOUBLE, props STRING
"""

REPORT_REQUESTS_DDL = """
request_id BIGINT, ts TIMESTAMP_NTZ, realm STRING, username STRING, client_id STRING,
auth_header STRING, status INT, error_message STRING, redirect_uri STRING, origin STRING,
duration_ms INT, remote_addr STRING
"""

ACCESS_LOG_DDL = """
request_id BIGINT, ts TIMESTAMP_NTZ, remote_addr STRING, method STRING, uri STRING,
protocol STRING, status INT, bytes_sent BIGINT, request_time DOUBLE, referer STRING,
user_agent STRING, request_headers STRING
"""

SITE_FILES_DDL = "path STRING, size_bytes BIGINT, modified TIMESTAMP_NTZ, content_type STRING"

SCHEMAS = {
    "realms": REALMS_DDL,
    "exported_users": EXPORTED_USERS_DDL,
    "ldif_lines": LDIF_LINES_DDL,
    "usage_events": USAGE_EVENTS_DDL,
    "report_requests": REPORT_REQUESTS_DDL,
    "access_log": ACCESS_LOG_DDL,
    "site_files": SITE_FILES_DDL,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def _field_types(schema: StructType) -> dict:
    return {f.name: f.dataType for f in schema.fields}


def check_schema(stored: StructType, declared: StructType, name: str) -> None:
    """Raise SchemaMismatch when a declared column is missing or typed differently."""
    have = _field_types(stored)
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name].simpleString() != field.dataType.simpleString():
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str, strict: bool = False) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema.

    With ``strict`` the stored schema (file footers only, no data scan) is
    checked first, so a missing or mistyped column fails the job instead of
    turning into NULLs.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    declared = declared_schema(name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """The input tables of one folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str, strict: bool = False) -> DataFrame:
        return read_table(self.spark, self.base, name, strict=strict)

    @property
    def realms(self) -> DataFrame:
        return self.read("realms")

    @property
    def exported_users(self) -> DataFrame:
        return self.read("exported_users")

    @property
    def ldif_lines(self) -> DataFrame:
        return self.read("ldif_lines")

    @property
    def usage_events(self) -> DataFrame:
        return self.read("usage_events")

    @property
    def report_requests(self) -> DataFrame:
        return self.read("report_requests")

    @property
    def access_log(self) -> DataFrame:
        return self.read("access_log")

    @property
    def site_files(self) -> DataFrame:
        return self.read("site_files")
