"""JSON realm exports as DataFrames.

An export is a folder of JSON documents, each spread over many lines, as identity servers write them.  A large realm
may come in several documents that each hold some of its accounts.  The schema is declared, so that a field that
some documents leave out is simply NULL.  Passwords and client secrets are not in the schema: they are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REALM_DOCUMENT_DDL = """
realm STRING, enabled BOOLEAN,
roles STRUCT<realm: ARRAY<STRUCT<name: STRING, description: STRING>>>,
users ARRAY<STRUCT<username: STRING, enabled: BOOLEAN, email: STRING, firstName: STRING, lastName: STRING,
  realmRoles: ARRAY<STRING>>>,
clients ARRAY<STRUCT<clientId: STRING, enabled: BOOLEAN, publicClient: BOOLEAN,
  redirectUris: ARRAY<STRING>, webOrigins: ARRAY<STRING>, directAccessGrantsEnabled: BOOLEAN,
  clientAuthenticatorType: STRING, bearerOnly: BOOLEAN>>
"""


def realm_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per realm document in ``paths`` and the folders below.

    Reading fails on a file that is not exactly one JSON document with a realm name and the declared types, also if
    it is cut off, goes on after its end or holds a second document.  Spark passes over files of no bytes.
    """
    files = spark.read.option("recursiveFileLookup", True).text(paths, wholetext=True)
    # The parser stops at the end of the first document.  The field after it is only seen if nothing else follows.
    text = F.concat(F.lit('{"document":'), F.regexp_replace("value", "^﻿", ""), F.lit(',"complete":true}'))
    schema = f"document STRUCT<{REALM_DOCUMENT_DDL}>, complete BOOLEAN"
    parsed = files.select(
        F.col("_metadata.file_path").alias("file"), F.from_json(text, schema, {"mode": "FAILFAST"}).alias("parsed")
    )
    whole = F.col("parsed.complete") & F.col("parsed.document.realm").isNotNull()
    error = F.raise_error(F.concat(F.lit("not a realm document: "), F.col("file")))
    return parsed.select(F.when(whole, F.col("parsed.document")).otherwise(error).alias("document")).select("document.*")


def realms_of(documents: DataFrame) -> DataFrame:
    """One row per realm: (realm, enabled, roles, clients), put together from all of its documents.

    A realm that one document disables is disabled.
    """

    def joined(values):
        return F.flatten(F.collect_list(values))

    return documents.groupBy("realm").agg(
        F.min("enabled").alias("enabled"),
        F.struct(joined("roles.realm").alias("realm")).alias("roles"),
        joined("clients").alias("clients"),
    )


def accounts_of(documents: DataFrame, realms: DataFrame) -> DataFrame:
    """One row per account with its realm's state, in the columns of ``operators.identity.realm_users``.

    Of several records of one account the first in order of its values counts, so a disabled one wins.
    """
    users = documents.select("realm", F.explode("users").alias("user")).where("user.username IS NOT NULL")
    fields = ["enabled", "email", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name")]
    one = (
        users.select("realm", "user.*")
        .groupBy("realm", "username")
        .agg(F.min(F.struct(*fields, F.col("realmRoles").alias("roles"))).alias("account"))
    )
    flags = realms.select("realm", F.col("enabled").alias("realm_enabled"))
    return one.join(flags, "realm").select("realm", "username", "realm_enabled", "account.*")
