"""Jobs that mend the log table: fill it after an outage, and load repaired records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.functions.payloads import LOG_COLUMNS, repair_logs
from emberlog.operators.copies import missing_copies
from emberlog.operators.landing import parse_landing
from emberlog.operators.records import COORDS, rejected_records
from emberlog.plans.retention import fresh_store
from emberlog.session import run_dir, shared_dir, use_utc
from emberlog.sources.store import next_backfill, read_day_store, write_batch, write_to_day_store
from emberlog.sources.tables import read_log_lines, read_topic

RESENT = r"\.retry$"


def without_resent(lines: DataFrame) -> DataFrame:
    """Landing lines without files that were sent again as ``<name>.retry`` although ``<name>`` is there too."""
    names = lines.select("file_name").distinct()
    again = names.where(F.col("file_name").rlike(RESENT)).select("file_name", F.regexp_replace("file_name", RESENT, "").alias("name"))
    held = again.join(names.withColumnRenamed("file_name", "name"), "name", "left_semi").select("file_name")
    return lines.join(held, "file_name", "left_anti")


def backfill(spark: SparkSession, lines: DataFrame, table: str) -> int:
    """Append to a day-partitioned log table what the hosts' landing files hold beyond it.

    Each distinct row then occurs as often as in the table or in the files,
    whichever is more.  Returns the number of rows added; a second run adds none,
    and a run after an interrupted one adds the rest.
    """
    rows = parse_landing(without_resent(lines)).select(*LOG_COLUMNS)
    shared_dir(spark)
    # Fixed before the table changes, since it is computed from that table.
    missing = missing_copies(read_day_store(spark, table), rows).checkpoint()
    found = missing.count()
    if found:
        write_to_day_store(missing, table, next_backfill(spark, table))
    return found


def backfill_store_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log table after an outage, filled from the landing files with the rows that it lacked."""
    use_utc(spark)
    table = fresh_store(spark, data_dir, "backfill")
    backfill(spark, read_log_lines(spark, data_dir), table)
    return read_day_store(spark, table)


REPAIRED = "kafka_partition int, kafka_offset long, log_level string, log_type string, message string, timestamp timestamp"


def repair_quarantine(spark: SparkSession, quarantine: DataFrame, store: str, run: int) -> int:
    """Append quarantined records that can be repaired to ``store``, as batch ``run``; returns how many.

    ``quarantine`` has the records' coordinates and ``payload``.  Records already
    in the store are left out, so a second run appends nothing; an interrupted run
    is repeated under its own number.
    """
    done = repaired_records(spark, store).where(F.col("batch_id") != run).select(*COORDS)
    fixed = repair_logs(quarantine.join(done, list(COORDS), "left_anti"), "payload", COORDS).where("repaired").drop("repaired").checkpoint()
    found = fixed.count()
    if found or run == 0:
        write_batch(fixed, store, run)
    return found


def repaired_records(spark: SparkSession, store: str) -> DataFrame:
    """Repaired records in ``store`` with the run that added them; none before the first run."""
    schema = f"{REPAIRED}, batch_id long"
    where = spark._jvm.org.apache.hadoop.fs.Path(store)
    if not where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store)


def repair_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected topic record, with its log fields if it could be repaired and loaded."""
    use_utc(spark)
    shared_dir(spark)
    work = run_dir(spark, "repair")
    write_batch(rejected_records(read_topic(spark, data_dir)), f"{work}/quarantine", 0)
    quarantine = spark.read.parquet(f"{work}/quarantine").select(*COORDS, "payload")
    repair_quarantine(spark, quarantine, f"{work}/store", 0)
    loaded = repaired_records(spark, f"{work}/store").withColumn("repaired", F.lit(True)).drop("batch_id")
    return quarantine.join(loaded, list(COORDS), "left").select(*COORDS, F.coalesce("repaired", F.lit(False)).alias("repaired"), *LOG_COLUMNS)
