"""Reports that compare log types, messages and customers with their own past.

All of them aggregate the records first, by hour, message kind or customer, so
that what is then put in order or joined stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlog.functions.levels import is_error, type_key
from emberlog.functions.text import first_line
from emberlog.operators.records import parse_records, valid_records
from emberlog.session import use_utc
from emberlog.sources.tables import read_stored_logs, read_topic

HISTORY_HOURS = 168
SILENCE_SECONDS = 3600
HOUR = 3_600_000_000


def error_outliers(topic: DataFrame, *, history: int = HISTORY_HOURS, least: int = 10, deviations: float = 3.0) -> DataFrame:
    """Hours in which a log type has far more errors than in the ``history`` hours before.

    Mean and deviation follow from running sums of the hourly counts and of their
    squares, so hours without errors need no row.  The first ``history`` hours of
    the topic are only looked back on.
    """
    hour = F.floor(F.unix_micros("kafka_time") / HOUR)
    errors = valid_records(topic).where(is_error(F.col("log_level"))).groupBy(type_key(F.col("log_type")).alias("type_key"), hour.alias("n")).agg(
        F.count("*").alias("errors")
    )
    past = Window.partitionBy("type_key").orderBy("n").rangeBetween(-history, -1)
    total = F.coalesce(F.sum("errors").over(past), F.lit(0))
    squares = F.coalesce(F.sum(F.col("errors") * F.col("errors")).over(past), F.lit(0))
    start = topic.agg(F.min(hour)).first()[0]
    compared = errors.select(
        "n", "type_key", "errors", (total / history).alias("expected"), (F.sqrt(squares * history - total * total) / history).alias("spread")
    )
    unusual = (F.col("errors") >= least) & (F.col("errors") > F.col("expected") + deviations * F.col("spread"))
    return compared.where(unusual & (F.col("n") >= F.lit(start) + history)).select(
        F.timestamp_micros(F.col("n") * HOUR).alias("hour"), "type_key", "errors", "expected", "spread"
    )


def unusual_error_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with at least ten errors of a log type and far more than in its own past week."""
    use_utc(spark)
    return error_outliers(read_topic(spark, data_dir))


def silences(topic: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Gaps of more than ``seconds`` between records of a log type, and types silent until now.

    Two records in one slot of that length cannot be further apart, so a gap lies
    between the last record of a slot and the first of the type's next one.
    """
    records = parse_records(topic, ("kafka_time",)).where("log_type IS NOT NULL AND kafka_time IS NOT NULL")
    slots = records.groupBy(type_key(F.col("log_type")).alias("type_key"), F.floor(F.unix_micros("kafka_time") / (seconds * 1_000_000)).alias("slot")).agg(
        F.min("kafka_time").alias("first"), F.max("kafka_time").alias("last_seen_at")
    )
    now = topic.agg(F.max("kafka_time")).first()[0]
    following = slots.withColumn("resumed_at", F.lead("first").over(Window.partitionBy("type_key").orderBy("slot")))
    until = F.coalesce("resumed_at", F.lit(now).cast("timestamp"))
    silent = F.unix_micros(until) - F.unix_micros("last_seen_at") > seconds * 1_000_000
    return following.where(silent).select("type_key", "last_seen_at", "resumed_at")


def silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a log type stopped reporting for more than an hour, and when it came back."""
    use_utc(spark)
    return silences(read_topic(spark, data_dir))


def message_kind(message):
    """First line with every run of ASCII letters and digits that holds a digit replaced by one ``#``."""
    return F.regexp_replace(first_line(message), "[A-Za-z0-9]*[0-9][A-Za-z0-9]*", "#")


def new_kinds(topic: DataFrame, stored: DataFrame) -> DataFrame:
    """Kinds of error message in the topic that no stored error has, with their first time and number."""
    is_message = is_error(F.col("log_level")) & F.col("message").isNotNull()
    found = valid_records(topic).where(is_message).groupBy(message_kind(F.col("message")).alias("kind")).agg(
        F.min("timestamp").alias("first_seen_at"), F.count("*").alias("records")
    )
    return found.join(stored.where(is_message).select(message_kind(F.col("message")).alias("kind")).distinct(), "kind", "left_anti")


def new_error_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of error message that the log store has never shown."""
    use_utc(spark)
    return new_kinds(read_topic(spark, data_dir), read_stored_logs(spark, data_dir))


STEP = r"^Customer ([0-9]+) (opened|put in basket|bought) item "


def funnel(topic: DataFrame) -> DataFrame:
    """By day: customers who opened an item, then put one in the basket, then bought one.

    Each step counts from the customer's first time at the step before, which is
    one grouped minimum after another; no customer's records are gathered.
    """
    message, when = F.col("message"), lambda action: F.when(F.col("action") == action, F.col("timestamp"))
    steps = valid_records(topic).where((type_key(F.col("log_type")) == "user_activity") & message.rlike(STEP)).select(
        F.to_date("timestamp").alias("day"), "timestamp", F.regexp_extract(message, STEP, 2).alias("action"),
        F.regexp_replace(F.regexp_extract(message, STEP, 1), "^0+(?=.)", "").alias("customer"),
    )
    ends = steps.groupBy("day", "customer").agg(F.min(when("opened")).alias("opened"), F.max(when("bought")).alias("bought"))
    later = steps.where("action = 'put in basket'").groupBy("day", "customer", "timestamp").agg(F.lit(1)).join(
        ends.where("opened IS NOT NULL"), ["day", "customer"]
    ).where("timestamp >= opened").groupBy("day", "customer").agg(F.min("timestamp").alias("basket"), F.first("bought").alias("bought"))
    reached = later.groupBy("day").agg(F.count("*").alias("in_basket"), F.count_if(F.col("bought") >= F.col("basket")).alias("bought"))
    return ends.groupBy("day").agg(F.count("opened").alias("opened")).join(reached, "day", "left").select(
        "day", "opened", F.coalesce("in_basket", F.lit(0)).cast("long").alias("in_basket"), F.coalesce("bought", F.lit(0)).cast("long").alias("bought")
    )


def purchase_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers went from opening an item to the basket to buying, by day."""
    use_utc(spark)
    return funnel(read_topic(spark, data_dir))
