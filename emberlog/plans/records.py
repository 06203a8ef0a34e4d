"""Record jobs over the log topic: decode, parse, validate, filter and census.

Each job takes ``(spark, data_dir)`` and returns a DataFrame keyed by the
record's broker coordinates (``kafka_partition``, ``kafka_offset``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlog.functions.levels import is_level_exact, is_level_ignore_case, type_key
from emberlog.functions.payloads import STRICT_JSON, with_one_object
from emberlog.operators import records as rec
from emberlog.session import run_dir, use_utc
from emberlog.sources.tables import read_topic


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw topic payload as UTF-8 text (invalid bytes become U+FFFD)."""
    return rec.decode_payloads(read_topic(spark, data_dir))


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload parsed into the four typed log fields, as the ingest job stores them."""
    use_utc(spark)
    return rec.parse_records(read_topic(spark, data_dir))


def validate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the trailing alerter can evaluate, with the lenient timestamp."""
    use_utc(spark)
    v = rec.valid_records(read_topic(spark, data_dir), keep=rec.COORDS)
    return v


def rejected_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that fail strict validation, with payload and reason, set aside in a new quarantine folder.

    The streaming jobs do the same per micro-batch
    (:func:`emberlog.streaming.ingest.start_quarantine_ingest`).
    """
    use_utc(spark)
    folder = run_dir(spark, "quarantine")
    rejected = rec.rejected_records(read_topic(spark, data_dir))
    rejected.write.parquet(folder)
    return spark.read.schema(rejected.schema).parquet(folder)


def filter_errors_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records whose level is exactly ERROR, as the per-batch alert selects them."""
    use_utc(spark)
    return rec.filter_level_exact(rec.parse_records(read_topic(spark, data_dir)))


def filter_errors_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records whose level is ERROR in any letter case, as the trailing alerter tests it."""
    use_utc(spark)
    return rec.filter_level_ignore_case(rec.parse_records(read_topic(spark, data_dir)))


def level_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw level spelling with its count and whether each alert rule counts it."""
    use_utc(spark)
    parsed = rec.parse_records(read_topic(spark, data_dir))
    counts = parsed.groupBy("log_level").agg(F.count(F.lit(1)).alias("records"))
    return counts.select(
        "log_level",
        "records",
        is_level_exact(F.col("log_level")).alias("matches_exact"),
        is_level_ignore_case(F.col("log_level")).alias("matches_ignore_case"),
    )


def key_census(topic: DataFrame) -> DataFrame:
    """Top-level keys of strict JSON-object payloads, with how often each holds null."""
    payloads = rec.decode_payloads(topic, keep=())
    as_map = with_one_object(payloads, F.col("payload"), "m", T.MapType(T.StringType(), T.StringType()), STRICT_JSON, ())
    objects = as_map.where(F.col("m").isNotNull())
    pairs = objects.select(F.explode("m").alias("key_name", "v"))
    return pairs.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("v").isNull()).alias("null_values"),
    )


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level keys producers send, to catch added, renamed or dropped fields."""
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return key_census(read_topic(spark, data_dir))


RETRY_SECONDS = 60


def without_redeliveries(topic: DataFrame, window_seconds: int = RETRY_SECONDS) -> DataFrame:
    """The coordinates and times of the records that are not producer retries.

    A record is a retry when some earlier record in arrival order (broker
    time, partition, offset) of the same topic has a byte-identical non-NULL
    value and arrived at most ``window_seconds`` before it.

    Time is cut into slots of that length.  Of equal payloads in one slot only
    the first can be no retry, and it is one if the last of the slot before came
    close enough.  So records are grouped by payload and slot, which keeps a
    payload repeated across the whole topic from landing in one task, and one
    small row per group meets the row of the slot before.  Payloads are compared
    through their SHA-256 digest.
    """
    micros, length = F.unix_micros("kafka_time"), int(window_seconds * 1_000_000)
    comparable = F.col("value").isNotNull() & F.col("kafka_time").isNotNull()
    slots = topic.where(comparable).groupBy(
        "topic", F.unhex(F.sha2("value", 256)).alias("digest"), (micros - F.pmod(micros, F.lit(length))).alias("slot")
    ).agg(
        F.min(F.struct("kafka_time", "kafka_partition", "kafka_offset")).alias("first"), F.max(micros).alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("topic", "digest").orderBy("slot"))
    firsts = slots.select("first", before.alias("before")).where(
        F.col("before").isNull() | (F.unix_micros("first.kafka_time") - F.col("before") > length)
    )
    columns = ("kafka_partition", "kafka_offset", "kafka_time")
    return firsts.select(*[f"first.{c}" for c in columns]).unionByName(topic.where(~comparable).select(*columns))


def dedupe_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic without producer retries (same payload re-sent within a minute)."""
    use_utc(spark)
    return without_redeliveries(read_topic(spark, data_dir))


def quarantine_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected topic records per UTC day of broker time and rejection reason.

    Shows which kinds of unreadable records producers send, and since when.
    """
    use_utc(spark)
    rejected = rec.rejected_records(read_topic(spark, data_dir), keep=rec.COORDS + ("kafka_time",))
    return rejected.groupBy(F.to_date("kafka_time").alias("day"), "reason").agg(F.count(F.lit(1)).alias("records"))


def log_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log type spelling in the topic with its count and normalised key.

    Shows producers that send ``Payment`` beside ``payment`` or pad the type,
    which the per-type reports fold together.
    """
    use_utc(spark)
    parsed = rec.parse_records(read_topic(spark, data_dir))
    counts = parsed.groupBy("log_type").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("log_type", type_key(F.col("log_type")).alias("type_key"), "records")
