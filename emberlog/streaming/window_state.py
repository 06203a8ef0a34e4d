"""Trailing counts over micro-batches, with window state that is only added to.

Records are evaluated in arrival order (broker time, partition, offset), but a
micro-batch may hold newer records of one partition than of another.  A record
therefore waits until every partition has passed its broker time.

Each micro-batch writes the few columns of its own records that counting needs,
and nothing else.  Which of them still wait, and which hits may still count,
follows from their times and from how far the batch before had come, a single
small row.  Once the records added since outnumber those kept before, the ones
still needed are written together as a snapshot, and older ones are deleted.  So
a micro-batch reads little more than it needs, and however many records wait,
each is rewritten only a few times.  A batch that runs again starts from the
same rows and overwrites its own.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.operators.prefix import bucket_bounds
from emberlog.operators.trailing import trailing_counts
from emberlog.sources.store import batch_folder, delete_folder, write_batch

COORDS = ("kafka_partition", "kafka_offset")
# Most micro-batches between two snapshots.
SNAPSHOT_EVERY = 24
# Records that are read again in each micro-batch rather than sorted out by a snapshot.
FEW_RECORDS = 50_000
# Records that one task sorts when many come due at once.
ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class Progress:
    """What a micro-batch leaves for the next one."""

    latest: list[tuple[int | None, int | None]] = field(default_factory=list)  # broker time by partition, in microseconds
    until: int | None = None  # all records before this broker time have been evaluated
    snapshot: int | None = None  # number of the snapshot to start from
    first: int = 0  # first micro-batch whose records are not in it
    kept: int = 0  # records in the snapshot
    added: int = 0  # records of the micro-batches since


def finished(batch_id: int) -> int:
    """The folder number of what was evaluated when a run was finished after ``batch_id``."""
    return -1 - batch_id


class WindowState:
    """Trailing counts after every record of a stream, kept under a checkpoint folder.

    ``hits`` names the counts: name -> (test on the valid record, window in
    seconds).  With ``keys``, name -> string column, each combination counts for
    itself.  ``write`` gets the evaluated records (coordinates, keys,
    ``evaluated_at`` and one column per count) and the folder number to write
    them under; it must replace what an earlier attempt wrote there.

    ``partitions`` is the topic's number of partitions: nothing is evaluated
    before each has delivered a record.  By default only those seen so far are
    waited for.  A partition that falls silent holds the others back; with
    ``idle_seconds`` it does so only until it is that far behind the newest
    record.  Records that come after their turn are counted against the hits
    known by then, and change no count already written.
    """

    def __init__(
        self,
        checkpoint: str,
        hits: dict[str, tuple[Column, int]],
        write: Callable[[DataFrame, int], None],
        *,
        keys: dict[str, Column] | None = None,
        partitions: int | None = None,
        idle_seconds: int | None = None,
        rows_per_bucket: int = ROWS_PER_BUCKET,
        snapshot_every: int = SNAPSHOT_EVERY,
    ):
        self.folder = checkpoint.rstrip("/") + "/window_state"
        self.hits, self.keys, self.write = hits, dict(keys or {}), write
        self.partitions, self.idle_seconds = partitions, idle_seconds
        self.rows_per_bucket, self.snapshot_every = rows_per_bucket, snapshot_every
        self.schema = ", ".join([
            "kafka_partition int, kafka_offset long, kafka_time timestamp, timestamp timestamp",
            *[f"`{k}` string" for k in self.keys], *[f"`hit_{n}` boolean" for n in hits], "evaluated boolean",
        ])
        self.last: tuple[int, Progress] | None = None
        self.written: list[tuple[int, str]] = []  # state folders of this run, with their batch

    def _progress(self, spark: SparkSession, batch_id: int) -> Progress:
        """What ``batch_id`` left, or what was left when a run was finished after it."""
        if batch_id < 0:
            return Progress()
        if self.last and self.last[0] == batch_id:
            return self.last[1]
        for number in (finished(batch_id), batch_id):
            try:
                row = spark.read.text(batch_folder(f"{self.folder}/progress", number)).first()
            except AnalysisException:
                continue
            if row:
                return Progress(**json.loads(row[0]))
        raise FileNotFoundError(f"{self.folder} lacks the state after micro-batch {batch_id}")

    def _save(self, spark: SparkSession, progress: Progress, number: int) -> None:
        row = spark.range(1, numPartitions=1).select(F.lit(json.dumps(asdict(progress))).alias("value"))
        write_batch(row, f"{self.folder}/progress", number, "text")

    def _records(self, spark: SparkSession, progress: Progress, upto: int) -> DataFrame:
        """The snapshot and the records of the micro-batches since, before ``upto``."""
        paths = [batch_folder(f"{self.folder}/records", b) for b in range(progress.first, upto)]
        if progress.snapshot is not None:
            paths.append(batch_folder(f"{self.folder}/snapshots", progress.snapshot))
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _alive(self, until: int | None) -> Column:
        """Whether a record's hits may count for records from ``until`` on."""
        if until is None:
            return F.lit(True)
        ends = [F.col(f"hit_{n}") & (F.unix_micros("timestamp") + int(win * 1_000_000) >= until) for n, (_, win) in self.hits.items()]
        return F.coalesce(F.exists(F.array(*ends), lambda x: x), F.lit(False))

    @staticmethod
    def _passed(until: int | None) -> Column:
        """Whether a record's turn has come.  Records without a broker time come before all others."""
        return F.col("kafka_time").isNull() | F.coalesce(F.unix_micros("kafka_time") < F.lit(until).cast("long"), F.lit(False))

    def _turn(self, progress: Progress, latest: Sequence[tuple[int | None, int | None]]) -> int | None:
        """The broker time before which every record has arrived."""
        times = [t for part, t in latest if part is not None and t is not None]
        passed = [] if progress.until is None else [progress.until]
        if times and len(times) >= (self.partitions or 0):
            passed.append(min(times))
        if times and self.idle_seconds is not None:
            passed.append(max(times) - self.idle_seconds * 1_000_000)
        return max(passed, default=None)

    def _evaluate(self, ready: DataFrame, earlier: DataFrame, number: int, most: int) -> None:
        """Count after each record of ``ready``, which has ``most`` records at the most."""
        many = most > self.rows_per_bucket
        counted = trailing_counts(
            ready,
            clock="kafka_time",
            event_time="timestamp",
            hits={n: (F.col(f"hit_{n}"), win) for n, (_, win) in self.hits.items()},
            order=[F.col(c) for c in COORDS],
            group=tuple(self.keys),
            bounds=bucket_bounds(ready, F.unix_micros("kafka_time"), rows_per_bucket=self.rows_per_bucket) if many else [],
            earlier=earlier,
            materialize=False,
            keep=(*COORDS, "kafka_time"),
        )
        self.write(counted.select(*COORDS, *self.keys, F.col("kafka_time").alias("evaluated_at"), *self.hits), number)

    def take(self, checked: DataFrame, batch_id: int) -> None:
        """Evaluate what comes due with a micro-batch of validated records (see ``validate_logs``)."""
        spark = checked.sparkSession
        before = self._progress(spark, batch_id - 1)
        self._clean(spark, batch_id - 1, before)
        own = checked.where("valid").select(
            *COORDS, "kafka_time", "timestamp", *[expr.cast("string").alias(k) for k, expr in self.keys.items()],
            *[F.coalesce(hit, F.lit(False)).alias(f"hit_{n}") for n, (hit, _) in self.hits.items()], F.lit(False).alias("evaluated"),
        )
        write_batch(own, f"{self.folder}/records", batch_id)
        self.written.append((batch_id, batch_folder(f"{self.folder}/records", batch_id)))
        latest, added = dict(before.latest), before.added
        for part, time, valid in checked.groupBy("kafka_partition").agg(F.unix_micros(F.max("kafka_time")), F.count_if("valid")).collect():
            latest[part] = max((t for t in (latest.get(part), time) if t is not None), default=None)
            added += valid
        until = self._turn(before, list(latest.items()))

        own = spark.read.schema(self.schema).parquet(batch_folder(f"{self.folder}/records", batch_id))
        known = self._records(spark, before, batch_id)
        done = F.col("evaluated") | self._passed(before.until)
        ready = known.where(~done).union(own).where(self._passed(until))
        self._evaluate(ready, known.where(done & self._alive(before.until)), batch_id, before.kept + added)

        after = replace(before, latest=list(latest.items()), until=until, added=added)
        if batch_id - before.first + 1 >= self.snapshot_every or added > max(before.kept, FEW_RECORDS):
            kept = known.withColumn("evaluated", done).union(own).withColumn("evaluated", F.col("evaluated") | self._passed(until))
            after = self._snapshot(kept.where(~F.col("evaluated") | self._alive(until)), after, batch_id, batch_id)
        self._save(spark, after, batch_id)
        self.last = batch_id, after

    def _snapshot(self, kept: DataFrame, progress: Progress, batch_id: int, number: int) -> Progress:
        path = batch_folder(f"{self.folder}/snapshots", number)
        write_batch(kept, f"{self.folder}/snapshots", number)
        self.written.append((batch_id, path))
        rows = kept.sparkSession.read.schema(self.schema).parquet(path).count()
        return replace(progress, snapshot=number, first=batch_id + 1, kept=rows, added=0)

    def _clean(self, spark: SparkSession, batch_id: int, progress: Progress) -> None:
        """Delete what this run wrote and ``progress``, which ``batch_id`` left, no longer needs."""
        if progress.snapshot != batch_id:
            return
        keep = batch_folder(f"{self.folder}/snapshots", batch_id)
        for _, path in (old := [w for w in self.written if w[0] <= batch_id and w[1] != keep]):
            delete_folder(spark, path)
        self.written = [w for w in self.written if w not in old]

    def finish(self, spark: SparkSession) -> None:
        """Evaluate the records that still wait after a bounded run has ended.

        Call it when nothing more is to come before them.  A later run goes on
        from there, and calling it twice changes nothing.
        """
        batches = spark.read.schema("value string, batch_id long").text(f"{self.folder}/progress")
        last = batches.agg(F.max("batch_id")).first()[0]
        progress = self._progress(spark, last)
        if progress.snapshot == finished(last):
            return
        known, done = self._records(spark, progress, last + 1), F.col("evaluated") | self._passed(progress.until)
        self._evaluate(known.where(~done), known.where(done & self._alive(progress.until)), finished(last), progress.kept + progress.added)
        after = self._snapshot(known.where(self._alive(progress.until)).withColumn("evaluated", F.lit(True)), progress, last, finished(last))
        self._save(spark, after, finished(last))
