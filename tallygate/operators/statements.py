"""Monthly usage statements per realm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.text import decimal_total

STATEMENT_COLUMNS = ["statement_month", "realm", "n_events", "current_value", "carried_value", "adjustments", "total_value"]


def monthly_statements(kept: DataFrame) -> DataFrame:
    """Book every kept event in the month it was received in; one row per month and realm, NULL being a realm.

    ``adjustments`` adds up negative values.  Of the others, ``carried_value`` is usage of earlier months that arrived
    late, and ``current_value`` the rest.
    """
    month = F.to_date(F.date_trunc("month", "received_at"))
    value = F.coalesce("value", F.lit(0.0))
    late = F.date_trunc("month", "ts") < F.date_trunc("month", "received_at")

    def total(which):
        return decimal_total(F.when(which, value).otherwise(0.0))

    return kept.groupBy(month.alias("statement_month"), "realm").agg(
        F.count("*").alias("n_events"), total((value >= 0) & ~late).alias("current_value"), total((value >= 0) & late).alias("carried_value"),
        total(value < 0).alias("adjustments"), decimal_total(value).alias("total_value"),
    )


# Reference SQL (DuckDB dialect) over the kept events of the usage feed, as view kept_events.
MONTHLY_STATEMENTS_SQL = """
WITH v AS (
  SELECT CAST(date_trunc('month', received_at) AS DATE) AS statement_month, realm, coalesce(CAST(value AS DECIMAL(18,2)), 0) AS value,
         date_trunc('month', ts) < date_trunc('month', received_at) AS late
  FROM kept_events)
SELECT statement_month, realm, count(*) AS n_events,
       CAST(coalesce(sum(value) FILTER (value >= 0 AND NOT late), 0) AS DOUBLE) AS current_value,
       CAST(coalesce(sum(value) FILTER (value >= 0 AND late), 0) AS DOUBLE) AS carried_value,
       CAST(coalesce(sum(value) FILTER (value < 0), 0) AS DOUBLE) AS adjustments, CAST(sum(value) AS DOUBLE) AS total_value
FROM v GROUP BY statement_month, realm
"""
