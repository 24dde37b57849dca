"""Reading tables as streams, running queries to completion, and their counters."""

from __future__ import annotations

import datetime as dt
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tarmac.session import is_folder
from tarmac.tables import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, **options: str) -> DataFrame:
    """A stored table read as a stream, with files that are added to it later.

    A table is a folder of part files or one file. Spark streams folders only, so a
    single file is read as the one match in its parent folder.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return stream_folder(spark, path, schema, **options)
    return stream_folder(spark, tables_dir, schema, pathGlobFilter=f"{name}.parquet", **options)


def stream_folder(spark: SparkSession, folder: str, schema, **options: str) -> DataFrame:
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(folder)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, most: int | None = None) -> Iterator[None]:
    """Streams that are started inside keep their state in at most ``most`` partitions (None: one for each core).

    Every batch opens and saves the state of each partition, also if it brings few rows or none, so more partitions
    than cores only make it slower. A stream copies the session's settings when it starts, and keeps the number as
    long as its checkpoint.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), most or spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


# The checkpoint writer that moves a finished file into place with one plain rename (a class of Spark 4.1).
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
SCRATCH_CHECKPOINT = {
    "spark.sql.streaming.checkpointFileManagerClass": PLAIN_FILES,
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@contextmanager
def scratch_checkpoints(spark: SparkSession) -> Iterator[None]:
    """For streams that are started inside and never resumed, such as a replay in a folder of its own: their
    checkpoints take fewer file operations.

    Every batch writes a file for each part of its state. On a local file system, Spark's usual way starts several
    shell commands for each, and adds a checksum file to the one that Hadoop keeps.
    """
    before = {name: spark.conf.get(name, None) for name in SCRATCH_CHECKPOINT}
    for name, value in SCRATCH_CHECKPOINT.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended. If one fails, the others are stopped and its failure is raised."""
    running = list(queries)
    try:
        while running:
            running = [q for q in running if not q.awaitTermination(1)]
    except StreamingQueryException:
        for q in running:
            q.stop()
        raise


def reached_watermark(query: StreamingQuery) -> dt.datetime | None:
    """The watermark of the query's last batch; None before any row has set one."""
    last = query.lastProgress
    text = last.eventTime.get("watermark") if last is not None else None
    reached = dt.datetime.fromisoformat(text) if text else None
    return reached if reached and reached.timestamp() > 0 else None


NEWEST = "newest"


class QueryCounters(StreamingQueryListener):
    """Running totals of observed metrics over every batch of each query started while it listens; of metrics
    named ``newest`` the greatest value.

    A query's own ``recentProgress`` keeps the last 100 batches only. Totals are kept by run, so other
    jobs of the session don't count.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._late: Counter[str] = Counter()
        self._observed: Counter[tuple[str, str, str]] = Counter()
        self._counted: dict[str, int] = {}
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def __enter__(self) -> QueryCounters:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        self.spark.streams.removeListener(self)

    def rows_dropped_as_late(self, *queries: StreamingQuery) -> int:
        return sum(self._late[str(q.runId)] for q in queries)

    def observed(self, name: str, metric: str, *queries: StreamingQuery) -> int:
        """An observed metric over all batches, 0 if there was none."""
        return sum(self._observed[str(q.runId), name, metric] for q in queries)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        run = str(progress.runId)
        self._late[run] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        for name, row in progress.observedMetrics.items():
            for metric, value in row.asDict().items():
                if isinstance(value, int):
                    so_far = self._observed[run, name, metric]
                    self._observed[run, name, metric] = max(so_far, value) if metric == NEWEST else so_far + value
        with self._change:
            self._counted[run] = progress.batchId
            self._change.notify_all()

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def catch_up(self, *queries: StreamingQuery, seconds: float = 10.0) -> None:
        """Wait until the batches that the queries have finished by now are counted: Spark reports them a little later."""
        done = {str(q.runId): q.lastProgress.batchId for q in queries if q.lastProgress is not None}
        with self._change:
            self._change.wait_for(lambda: all(self._counted.get(run, -1) >= batch for run, batch in done.items()), seconds)

    def wait_for(self, *queries: StreamingQuery, seconds: float = 60.0) -> None:
        """Wait until all batches of ended queries are counted."""
        runs = {str(q.runId) for q in queries}
        with self._change:
            if not self._change.wait_for(lambda: runs <= self._ended, seconds):
                raise TimeoutError("the counters of an ended query did not arrive")
