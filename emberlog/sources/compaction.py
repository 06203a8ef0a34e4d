"""Merge the many small files that appends leave in a partitioned catalog table.

A crowded partition is written anew with few files, in a folder of its own, and
the catalog is then pointed there.  That switch is one metadata change for each
partition, so a reader or an interrupted run sees the old files or the new ones,
never both and never neither.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 64 * 2**20
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partition:
    """One partition of a table and the data files in its folder."""

    value: str | None  # as the catalog writes it
    location: str
    files: tuple[str, ...]
    size: int

    def allowed(self, file_bytes: int) -> int:
        """One file, and one more for each full ``file_bytes``."""
        return 1 + self.size // file_bytes


def _spec(column: str, value: str | None) -> str:
    return f"PARTITION (`{column}` = {'NULL' if value is None else repr(value)})"


def partitions(spark: SparkSession, table: str) -> tuple[str, list[Partition]]:
    """(partition column, partitions) of a table with one partition column, from metadata alone."""
    found, column = [], ""
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        column, text = row[0].split("=", 1)
        value = None if text == NULL_PARTITION else text
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {table} {_spec(column, value)}").where("col_name = 'Location'").first()
        folder = spark._jvm.org.apache.hadoop.fs.Path(details["data_type"])
        listed = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
        files = {f.getPath().getName(): f.getLen() for f in listed if f.isFile() and f.getPath().getName()[0] not in "._"}
        found.append(Partition(value, details["data_type"], tuple(sorted(files)), sum(files.values())))
    return column, found


def compact_table(spark: SparkSession, table: str, folder: str, *, file_bytes: int = FILE_BYTES) -> int:
    """Merge files where a partition has more than one, plus one for each full ``file_bytes``.

    New files go to a new folder under ``folder``.  Returns how many partitions
    were merged; a second run finds none.  A partition whose files changed
    meanwhile keeps them and is left to the next run.  Replaced files stay where
    they are, since readers that began earlier still need them.
    """
    column, found = partitions(spark, table)
    crowded = [p for p in found if len(p.files) > p.allowed(file_bytes)]
    if not crowded:
        return 0
    key = F.col(column).cast("string")
    same = lambda p: key.eqNullSafe(F.lit(p.value))
    # Merged rows compress better, so a file holds what took up four times its least size before.
    large = [(p, p.allowed(4 * file_bytes)) for p in crowded if p.allowed(4 * file_bytes) > 1]
    files = reduce(lambda rest, x: F.when(same(x[0]), x[1]).otherwise(rest), large, F.lit(1))
    rows = spark.table(table)
    chosen = key.isin([p.value for p in crowded if p.value is not None])
    if any(p.value is None for p in crowded):
        chosen = F.coalesce(chosen, F.lit(True))
    # The place in its file deals rows out evenly, and alike when a task runs again.
    part = F.pmod(F.col("_metadata.row_index"), files)
    merged = f"{folder.rstrip('/')}/compacted-{uuid.uuid4().hex}"
    rows.where(chosen).select(*rows.columns, part.alias("__part")).repartition(column, "__part").drop("__part").write.partitionBy(column).parquet(merged)
    now = {p.value: p for p in partitions(spark, table)[1]}
    unchanged = [p for p in crowded if now.get(p.value) == p]
    for p in unchanged:
        place = f"{merged}/{column}={NULL_PARTITION if p.value is None else p.value}"
        spark.sql(f"ALTER TABLE {table} {_spec(column, p.value)} SET LOCATION '{place}'")
    spark.catalog.refreshTable(table)
    return len(unchanged)
