"""Message text helpers: shapes, user ids and failure reasons.

All are regular-expression column functions evaluated on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlog.functions.levels import strip_space


def first_line(message: Column) -> Column:
    """Text before the first line feed (the whole text when there is none)."""
    return F.substring_index(message, "\n", 1)


def message_shape(message: Column) -> Column:
    """First line with every maximal run of ASCII digits replaced by one ``#``."""
    return F.regexp_replace(first_line(message), "[0-9]+", "#")


# User-activity messages start with "Customer <digits>".
_CUSTOMER = r"^Customer ([0-9]+)"


def customer_id(message: Column) -> Column:
    """The customer number that starts a user-activity message, else NULL."""
    digits = F.regexp_extract(message, _CUSTOMER, 1)
    return F.when(message.rlike(_CUSTOMER), digits.try_cast("bigint"))


_REASON_MARK = "reason: "


def failure_reason(message: Column) -> Column:
    """Text after the first ``reason: `` up to the end of that line, trimmed; NULL if absent."""
    pos = F.instr(message, _REASON_MARK)
    rest = F.substring(message, pos + F.lit(len(_REASON_MARK)), F.lit(1 << 30))
    line = F.substring_index(rest, "\n", 1)
    return F.when(pos > 0, strip_space(line))
