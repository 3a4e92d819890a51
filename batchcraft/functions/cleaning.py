"""Column cleaning helpers shared by the account and forum jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (any Unicode white space, not only blanks)."""
    return F.regexp_replace(col, F.lit(_EDGE_SPACE), F.lit(""))


def null_if_empty(col: Column) -> Column:
    return F.when(col != "", col)


def normalized_email(email: Column) -> Column:
    """E-mail trimmed and lower-cased; null when null or empty."""
    return null_if_empty(F.lower(strip_ws(email)))


def normalized_country(country: Column) -> Column:
    """Country code trimmed and upper-cased; null when null or empty."""
    return null_if_empty(F.upper(strip_ws(country)))


def country_or_unknown(country: Column) -> Column:
    return F.coalesce(normalized_country(country), F.lit("UNKNOWN"))
