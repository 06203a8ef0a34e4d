"""Judge web addresses by explicit rules and by rules mined from labels.

An address becomes a set of tokens: its top-level domain, host parts and path
parts.  FP-growth finds token combinations that occur often with a label, and
those that predict it surely enough become rules.  An inverted index from
tokens to rules finds the ones that fit an address; explicit rules for a host
and path go first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address; parts of the path that are numbers are left out."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.filter(labels, lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    parts = F.filter(F.split(path, r"[/._-]"), lambda x: (x != "") & ~x.rlike("^[0-9]+$"))
    domain = F.array(F.concat(F.lit("domain:"), F.element_at(labels, -1)))
    return F.array_distinct(F.concat(domain, hosts, F.transform(parts, lambda x: F.concat(F.lit("path:"), ascii_lower(x)))))


def mine_rules(labelled: DataFrame, *, support: float, confidence: float) -> DataFrame:
    """Rules (``rule_id``, ``tokens``, ``verdict``, ``confidence``, ``lift``) from ``tokens`` and a 0/1 ``blocked``.

    A rule's tokens occur with its verdict in at least ``support`` of the rows,
    and at least ``confidence`` of the rows that hold them carry it.
    """
    verdict = F.when(F.col("blocked") == 1, "verdict:block").otherwise("verdict:allow")
    baskets = labelled.where("blocked IS NOT NULL").select(F.array_union("tokens", F.array(verdict)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    return (
        model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
        .select(
            F.xxhash64(F.array_sort("antecedent"), "consequent").alias("rule_id"), F.col("antecedent").alias("tokens"),
            F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "lift",
        )
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    labels: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    support: float = 0.001,
    confidence: float = 0.6,
    default: str = "allow",
) -> DataFrame:
    """A verdict for every address of ``pages``.

    ``rules`` are (verdict, host, path) and fit the host with its subdomains
    where the path starts alike; the longest rule wins.  Other addresses get
    the verdict of the surest mined rule that fits (more tokens, then ``block``
    on a tie), and ``default`` where none does.  ``labels`` has a key of
    ``pages`` and 1 for addresses to block, 0 for others.

    Returns the key, ``host``, ``path``, ``rule`` (null if mined or default),
    ``verdict`` and ``confidence`` of the mined rule.  A null address or one
    without ``://`` has empty parts.  Repeated rows are judged alike.
    """
    key, blocked = labels.columns
    parts = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    fits = [
        F.when(
            ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
            F.struct(F.lit(len(host) + len(path)).alias("length"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("said")),
        )
        for verdict, host, path in rules
    ]
    explicit = F.array_max(F.array_compact(F.array(*fits).cast("array<struct<length:int,rule:string,said:string>>")))
    urls = stored(parts.withColumn("tokens", F.array_sort(url_tokens(F.col("host"), F.col("path")))).withColumn("explicit", explicit), "urls")

    # Addresses with equal tokens get equal verdicts, so each combination is judged once.
    wanted = labels.select(F.col(key).alias(id_col), F.col(blocked).alias("blocked")).where(F.col(id_col).isNotNull())
    mined = stored(mine_rules(urls.join(wanted, id_col), support=support, confidence=confidence), "url-rules")
    index = mined.select(F.explode("tokens").alias("token"), "rule_id", F.size("tokens").alias("n"), "verdict", "confidence")
    combinations = urls.where("explicit IS NULL").select("tokens").distinct()
    matched = (
        combinations.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
        .groupBy("tokens", "rule_id").agg(F.count("*").alias("held"), F.first("n").alias("n"), F.first("verdict").alias("verdict"), F.first("confidence").alias("confidence"))
        .where("held = n")
        .groupBy("tokens").agg(F.max(F.struct("confidence", "n", "verdict")).alias("mined"))
    )
    judged = stored(matched, "url-verdicts")
    return urls.join(judged, "tokens", "left").select(
        id_col, "host", "path", F.col("explicit.rule").alias("rule"),
        F.coalesce("explicit.said", "mined.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("explicit").isNull(), F.col("mined.confidence")).alias("confidence"),
    )
