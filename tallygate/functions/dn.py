"""Distinguished-name (DN) column expressions.

A DN is split into relative parts (RDNs) at commas that are not preceded by
a backslash.  Its key trims and lower-cases every part and rejoins them with
',', so ``UID=Ann, OU=People`` and ``uid=ann,ou=people`` compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma that is not escaped with a backslash separates two RDNs.
RDN_SEPARATOR = r"(?<!\\),"


def dn_split(dn: Column) -> Column:
    """The RDNs of a DN, as written (untrimmed), leftmost first."""
    return F.split(dn, RDN_SEPARATOR)


def dn_key(dn: Column) -> Column:
    """Normalised DN: parts trimmed, lower-cased and joined with ','."""
    return F.when(
        dn.isNotNull(),
        F.array_join(F.transform(dn_split(dn), lambda p: F.lower(F.trim(p))), ","),
    )


def parent_key(key: Column) -> Column:
    """A normalised DN without its first part; NULL for a one-part DN."""
    parts = F.split(key, RDN_SEPARATOR)
    return F.when(F.size(parts) > 1, F.array_join(F.slice(parts, 2, F.size(parts) - 1), ","))


def rdn_attr(part: Column) -> Column:
    """Attribute name of one RDN: text before the first '=', trimmed and lower-cased."""
    return F.lower(F.trim(F.substring_index(part, "=", 1)))


def rdn_value(part: Column) -> Column:
    """Value of one RDN: text after the first '=', trimmed; NULL when there is no '='."""
    pos = F.instr(part, "=")
    return F.when(pos > 0, F.trim(F.substr(part, pos + F.lit(1))))
