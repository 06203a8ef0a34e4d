"""What producers say beyond level and type: facts in messages, and fields of their own.

Orders, amounts, customers and items stand in the text of payment and activity
messages; hosts, versions or regions in further keys of the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlog.functions.levels import is_error, strip_space, type_key
from emberlog.functions.payloads import STRICT_JSON, WIRE_SCHEMA, validate_logs, with_one_object
from emberlog.functions.text import first_line
from emberlog.operators.records import COORDS, decode_payloads, valid_records
from emberlog.session import run_dir, use_utc
from emberlog.sources.tables import read_topic

AUTHORIZED = r"(?s)^Payment authorized for order ([0-9]{1,18}), amount ([0-9]{1,10}\.[0-9]{2}) EUR\z"
DECLINED = r"(?s)^Payment declined for order ([0-9]{1,18}), reason: (.*)\z"
ACTION = r"(?s)^Customer ([0-9]{1,18}) (opened|put in basket|bought|dropped from basket|saved) item ([0-9]{1,18})(?: .*)?\z"
FACTS = ("event", "order_id", "amount", "reason", "customer_id", "item_id")


def message_facts(topic: DataFrame) -> DataFrame:
    """Typed facts of every valid payment and activity record.

    ``facts`` says where a record belongs: ``payments``, ``actions``, or
    ``unread`` if its message has none of the known forms.  Only unread records keep their ``message``.
    """
    records = valid_records(topic, keep=COORDS).where(type_key(F.col("log_type")).isin("payment", "user_activity"))
    line = F.coalesce(first_line(F.col("message")), F.lit(""))
    read = records.select(*COORDS, "message", line.alias("line"))
    line = F.col("line")
    authorized, declined, action = (line.rlike(form) for form in (AUTHORIZED, DECLINED, ACTION))
    part = lambda form, group: F.regexp_extract(line, form, group)
    return read.select(
        *COORDS,
        F.when(authorized, "authorized").when(declined, "declined").when(action, part(ACTION, 2)).alias("event"),
        F.when(authorized, part(AUTHORIZED, 1)).when(declined, part(DECLINED, 1)).cast("long").alias("order_id"),
        F.when(authorized, part(AUTHORIZED, 2)).cast("decimal(12,2)").alias("amount"),
        F.when(declined, strip_space(part(DECLINED, 2))).alias("reason"),
        F.when(action, part(ACTION, 1)).cast("long").alias("customer_id"),
        F.when(action, part(ACTION, 3)).cast("long").alias("item_id"),
        F.when(~(authorized | declined | action), F.col("message")).alias("message"),
        F.when(authorized | declined, "payments").when(action, "actions").otherwise("unread").alias("facts"),
    )


def write_message_facts(topic: DataFrame, folder: str) -> DataFrame:
    """Write payments, actions and unread records to tables of their own under ``folder``, in one pass.

    Each is a Parquet folder named ``facts=payments`` and so on.  Returns all three, read back.
    """
    found = message_facts(topic)
    found.write.partitionBy("facts").parquet(folder)
    return topic.sparkSession.read.schema(found.schema).parquet(folder)


def message_facts_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and activity messages as typed tables, read back together."""
    use_utc(spark)
    return write_message_facts(read_topic(spark, data_dir), run_dir(spark, "facts")).select(*COORDS, *FACTS)


def extra_field_rates(topic: DataFrame) -> DataFrame:
    """Error rate of every value of every field that producers add to valid records.

    Beside it stands the rate of the records that have another value there.
    Values are counted before fields are summed up, so a field that differs in
    every record burdens no single task.
    """
    valid = validate_logs(decode_payloads(topic, keep=())).where("valid").select("payload", is_error(F.col("log_level")).alias("is_error"))
    parsed = with_one_object(valid, F.col("payload"), "m", T.MapType(T.StringType(), T.StringType()), STRICT_JSON, ("is_error",))
    pairs = F.map_entries("m")
    later = lambda pair, i: F.exists(F.slice("pairs", i + 2, F.size("pairs")), lambda other: other["key"] == pair["key"])
    extra = F.filter(pairs, lambda pair: ~pair["key"].isin(WIRE_SCHEMA.names))
    last = F.filter("pairs", lambda pair, i: pair["value"].isNotNull() & ~later(pair, i))
    values = parsed.select("is_error", extra.alias("pairs")).select("is_error", F.inline(last).alias("field", "value"))
    counts = values.groupBy("field", "value").agg(F.count("*").alias("records"), F.count_if("is_error").alias("errors"))
    fields = counts.groupBy("field").agg(F.sum("records").alias("all_records"), F.sum("errors").alias("all_errors"))
    others = F.col("all_records") - F.col("records")
    return counts.join(fields, "field").select(
        "field", "value", "records", "errors", (F.col("errors") / F.col("records")).alias("error_rate"),
        F.when(others > 0, (F.col("all_errors") - F.col("errors")) / others).alias("other_error_rate"),
    )


def error_rate_by_extra_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rates by host, version, region or whatever else producers add to their records."""
    use_utc(spark)
    return extra_field_rates(read_topic(spark, data_dir))
