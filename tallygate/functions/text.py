"""Text normalisation helpers.

Spark has no built-in Unicode normalisation, so NFC runs in an Arrow-batched
pandas UDF; everything else stays in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form; NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def email_norm(email: Column) -> Column:
    """Email trimmed, NFC-normalised and lower-cased; empty results become NULL."""
    v = F.lower(nfc(F.trim(email)))
    return F.when(v != "", v)


def field_norm(value: Column) -> Column:
    """A profile field trimmed and NFC-normalised, case kept."""
    return nfc(F.trim(value))


def strip_query(uri: Column) -> Column:
    """A request target without its query string (text before the first '?')."""
    return F.substring_index(uri, "?", 1)


def decimal_total(value: Column) -> Column:
    """Sum of non-NULL values as DECIMAL(18,2), returned as DOUBLE (order independent)."""
    return F.sum(value.cast("decimal(18,2)")).cast("double")
