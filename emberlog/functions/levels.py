"""Level and type tests used by the two alert rules.

The per-batch rule compares the level exactly (case-sensitive, untrimmed);
the trailing rule upper-cases it first (still untrimmed).  A NULL level is
never an error.  Normalised keys (trimmed, re-cased) are for reporting only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_LEVEL = "ERROR"


def is_level_exact(level: Column, wanted: str = ERROR_LEVEL) -> Column:
    """True when the level equals ``wanted`` exactly; NULL counts as false."""
    return F.coalesce(level == F.lit(wanted), F.lit(False))


def is_level_ignore_case(level: Column, wanted: str = ERROR_LEVEL) -> Column:
    """True when the upper-cased level equals ``wanted`` upper-cased; no trimming."""
    return F.coalesce(F.upper(level) == F.lit(wanted.upper()), F.lit(False))


def is_error(level: Column) -> Column:
    """The trailing alerter's error test: upper-cased level equals ERROR."""
    return is_level_ignore_case(level, ERROR_LEVEL)


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def level_key(level: Column) -> Column:
    """Level trimmed of surrounding white space and upper-cased, for reports."""
    return F.upper(strip_space(level))


def type_key(log_type: Column) -> Column:
    """Log type trimmed and lower-cased, so ``Payment`` and ``payment`` group together."""
    return F.lower(strip_space(log_type))
