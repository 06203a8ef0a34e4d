"""Alert rules from the rule table: what they count, and where they fire."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.functions.levels import is_level_exact, is_level_ignore_case

THRESHOLD = 10


def threshold(count_col: str, limit: int = THRESHOLD, inclusive: bool = True) -> Column:
    """The alert test: ``count >= limit`` when inclusive, else ``count > limit``."""
    c = F.col(count_col)
    return c >= F.lit(limit) if inclusive else c > F.lit(limit)


def rule_hits(rules: list[dict]) -> dict:
    """What each rule counts: ``rule_<id>`` -> (test on a parsed record, window in seconds)."""
    out = {}
    for r in rules:
        level = r["log_level"]
        test = (
            is_level_ignore_case(F.col("log_level"), level) if r["ignore_case"]
            else is_level_exact(F.col("log_level"), level)
        )
        if r["log_type"] is not None:
            test = test & F.coalesce(F.upper(F.col("log_type")) == F.lit(r["log_type"].upper()), F.lit(False))
        if r["pattern"] is not None:
            test = test & F.coalesce(F.col("message").rlike(r["pattern"]), F.lit(False))
        out[f"rule_{r['rule_id']}"] = (test, int(r["window_seconds"]))
    return out


def rule_firings(counted: DataFrame, rules: list[dict], keep: Sequence[str]) -> DataFrame:
    """One row per rule and row of ``counted`` (with ``rule_<id>`` counts) where the rule fires."""
    fired = []
    for r in rules:
        name = f"rule_{r['rule_id']}"
        fires = threshold(name, int(r["threshold"]), bool(r["inclusive"]))
        fired.append(F.when(fires, F.struct(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), F.col(name).cast("bigint").alias("match_count"))))
    exploded = counted.select(*keep, F.explode(F.filter(F.array(*fired), lambda x: x.isNotNull())).alias("f"))
    return exploded.select("f.rule_id", *keep, "f.match_count")
