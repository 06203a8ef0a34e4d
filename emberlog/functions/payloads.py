"""Column expressions that turn raw log payloads into typed log fields.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions``,
so it runs inside whole-stage code generation on the executors.

Two readings of a payload exist because two consumers read the topic:

* the *permissive* parse is what the ingest job stores: single-quoted JSON is
  accepted, any malformed payload becomes an all-NULL row, and the wire
  timestamp must match ``yyyy-MM-dd HH:mm:ss`` exactly;
* the *strict* validation is what the trailing alerter can evaluate: the
  payload must be one strict JSON object whose ``timestamp`` is a string in the
  lenient form ``yyyy-M-d H:m:s``.  Records that fail are set aside with a
  reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The wire record: four strings, as producers send them.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# The parsed log row as the log table stores it: timestamp typed and last.
LOG_COLUMNS = ("log_level", "log_type", "message", "timestamp")
LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_level", T.StringType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Wire timestamp format written by producers and read by the ingest job.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exact wire form: two-digit fields, one space, nothing around it.
EXACT_TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Lenient form accepted by the alerter: unpadded month, day and clock fields.
LENIENT_TIME_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"
LENIENT_TIME_FORMAT = "yyyy-M-d H:m:s"

# from_json options: the ingest job accepts single quotes (Spark's default), the
# strict reading refuses them; neither takes the non-standard NaN and Infinity.
PERMISSIVE_JSON = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}


# The well-formed UTF-8 byte sequences, with each byte written as the character of its number.
UTF8_SEQUENCES = (
    r"[\x00-\x7F]+",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def decode_payload(value: Column) -> Column:
    """Decode a binary payload as UTF-8, replacing each invalid byte with U+FFFD.

    NULL stays NULL and the empty payload becomes the empty string; nothing is
    trimmed or re-cased.
    """
    pieces = F.regexp_extract_all(F.decode(value, "ISO-8859-1"), F.lit("|".join([*UTF8_SEQUENCES, r"[\x80-\xFF]"])), F.lit(0))
    # A piece that is no sequence is a single byte, which becomes one replacement character.
    repaired = F.array_join(F.transform(pieces, lambda p: F.make_valid_utf8(F.encode(p, "ISO-8859-1").cast("string"))), "")
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def exact_wire_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly (real calendar dates only), else NULL."""
    return F.when(
        text.rlike(EXACT_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)),
    )


def lenient_wire_time(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s`` (one- or two-digit fields, four-digit year), else NULL."""
    return F.when(
        text.rlike(LENIENT_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(LENIENT_TIME_FORMAT)),
    )


# Key of the object that closes the wrapper of a payload.
END_MARK = "__end"


def with_one_object(
    df: DataFrame, text: Column, name: str, schema: T.DataType, options: dict, carry: tuple[str, ...]
) -> DataFrame:
    """Add column ``name``: ``text`` parsed as exactly one JSON object (else NULL).

    Spark's JSON reader stops after the first value and ignores what follows.
    The text is therefore parsed as the first of two array elements, of which
    the second holds the text's own hash: whatever else the text contains, a
    further object or a closing bracket, moves or hides that element.

    The parse gets its own projection, so the tests and the field access read
    one parsed value instead of repeating the parse.
    """
    mark = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"'), mark, F.lit('"}]'))
    element = T.StructType([*schema.fields, T.StructField(END_MARK, T.StringType())]) if isinstance(schema, T.StructType) else schema
    staged = df.select(*carry, F.from_json(wrapped, T.ArrayType(element), options).alias("__parsed"), mark.alias("__mark"))
    alone = (F.size("__parsed") == 2) & (F.col("__parsed")[1][END_MARK] == F.col("__mark"))
    return staged.select(*carry, F.when(alone, F.col("__parsed")[0]).alias(name))


def _fields_once(staged: DataFrame, carry: tuple[str, ...], fields: list[Column]) -> DataFrame:
    """Unpack a parsed struct through a one-row generator.

    Filters written on the unpacked fields then stay above the generator, so
    Catalyst cannot push them down into the scan as copies of the (costly)
    JSON parse: every payload is parsed exactly once per query.
    """
    return staged.select(*carry, F.inline(F.array(F.struct(*fields))))


def parse_logs(df: DataFrame, text_col: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse payload texts into the stored log layout, permissively.

    Keys are matched exactly; strings are kept as is and any other JSON value
    becomes its compact JSON text; malformed text yields an all-NULL row, which
    is kept.  ``keep`` columns are carried in front of the four log columns.
    """
    staged = with_one_object(df, F.col(text_col), "__w", WIRE_SCHEMA, PERMISSIVE_JSON, keep)
    return _fields_once(staged, keep, [
        F.col("__w.log_level").alias("log_level"),
        F.col("__w.log_type").alias("log_type"),
        F.col("__w.message").alias("message"),
        exact_wire_time(F.col("__w.timestamp")).alias("timestamp"),
    ])


def validate_logs(df: DataFrame, text_col: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """Strictly validate payload texts.

    Returns one row per input row with ``payload``, the parsed log columns with
    the lenient timestamp, a boolean ``valid`` and a short ``reject_reason``
    (NULL when valid).  The payload is kept so that rejected rows can be set
    aside with it.
    """
    with_text = df.select(*keep, F.col(text_col).alias("payload"))
    staged = with_one_object(with_text, F.col("payload"), "__s", WIRE_SCHEMA, STRICT_JSON, keep + ("payload",))
    ts_text = F.col("__s.timestamp")
    ts = lenient_wire_time(ts_text)
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null payload"))
        .when(ts_text.isNull(), F.lit("not a strict JSON object with a timestamp string"))
        .when(ts.isNull(), F.lit("unreadable timestamp"))
    )
    return _fields_once(staged, keep, [
        F.col("payload").alias("payload"),
        F.col("__s.log_level").alias("log_level"),
        F.col("__s.log_type").alias("log_type"),
        F.col("__s.message").alias("message"),
        ts.alias("timestamp"),
        ts.isNotNull().alias("valid"),
        reason.alias("reject_reason"),
    ])


# An object in an array of its own.
WRAPPED_PATTERN = r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
# Lenient time with T for the space, and with a fraction, a Z or both after it.
LOOSE_TIME_PATTERN = r"^([0-9-]+)[ T]([0-9:]+)(?:\.[0-9]+)?Z?\z"
# Seconds of the first instant of year 1 and the last of year 9999, UTC.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def repair_logs(df: DataFrame, text_col: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse payloads that strict validation rejects for a known fault.

    Accepted are single quotes, one object wrapped in an array, a timestamp as a
    whole number of seconds since 1970, and one with ``T``, a fraction (dropped)
    or ``Z``.  Returns ``keep``, ``repaired`` and the log columns, null where the
    payload stays unreadable.  The timestamp is read as a VARIANT, which tells a number from its text.
    """
    fields = [T.StructField("timestamp", T.VariantType()) if f.name == "timestamp" else f for f in WIRE_SCHEMA]
    inner = F.regexp_extract(text_col, WRAPPED_PATTERN, 1)
    both = df.select(*keep, F.col(text_col).alias("__plain"), F.when(F.col(text_col).rlike(WRAPPED_PATTERN), inner).alias("__inner"))
    both = with_one_object(both, F.col("__plain"), "__a", T.StructType(fields), PERMISSIVE_JSON, (*keep, "__inner"))
    both = with_one_object(both, F.col("__inner"), "__b", T.StructType(fields), PERMISSIVE_JSON, (*keep, "__a"))
    found = both.select(*keep, F.coalesce("__a", "__b").alias("__w"))
    stamp, kind = F.col("__w.timestamp"), F.schema_of_variant(F.col("__w.timestamp"))
    seconds, text = F.try_variant_get(stamp, "$", "bigint"), F.try_variant_get(stamp, "$", "string")
    plain = F.concat(F.regexp_extract(text, LOOSE_TIME_PATTERN, 1), F.lit(" "), F.regexp_extract(text, LOOSE_TIME_PATTERN, 2))
    time = F.when((kind == "BIGINT") & seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds)).when(
        kind == "STRING", lenient_wire_time(plain)
    )
    timed = _fields_once(found, keep, [F.col("__w").alias("__w"), time.alias("timestamp")])
    good = F.col("timestamp").isNotNull()
    return timed.select(*keep, good.alias("repaired"), *[F.when(good, F.col(f"__w.{c}")).alias(c) for c in LOG_COLUMNS[:3]], "timestamp")


def encode_logs(df: DataFrame) -> DataFrame:
    """Encode stored log rows as one JSON object each (column ``value``).

    The timestamp is written as ``yyyy-MM-dd HH:mm:ss`` and NULL fields are
    written as JSON null, so parsing ``value`` gives the row back with its
    timestamp cut to whole seconds.
    """
    return df.select(
        F.to_json(
            F.struct(
                F.date_format("timestamp", WIRE_TIME_FORMAT).alias("timestamp"),
                F.col("log_level"),
                F.col("log_type"),
                F.col("message"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("value")
    )
