"""Jobs that start from exported files instead of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators import access, directory
from tallygate.sources.ldif import ldif_lines_from_files
from tallygate.sources.realm_files import accounts_of, realm_scan, realms_of


def identities_from_files(spark: SparkSession, realm_files: str | list[str], directory_files: str | list[str]) -> DataFrame:
    """One identity per realm and username from JSON realm exports and LDIF directory dumps.

    A realm record wins over the directory's; see ``operators.access.identity_union``.  Malformed documents fail the
    job, and no password or client secret is read from the realm files or returned.
    """
    documents = realm_scan(spark, realm_files)
    realms = realms_of(documents)
    people = directory.Directory(ldif_lines_from_files(spark, directory_files)).people()
    return access.identity_union(accounts_of(documents, realms), people, realms)
