"""Streaming airport delay statistics into the append-only stats table.

Windows are emitted once, when the watermark passes their end (append mode). Each
micro-batch is written beside the table and then moved into it under a name made of
the stream and the batch, so a restart neither repeats nor loses rows, and the table
stays a plain one that batch jobs append to as well. Two watermark policies are offered:

* one watermark per topic, set after each topic's own parsing (Spark keeps the
  smaller of the two), so a lagging topic loses no data, but a quiet topic
  holds back all output, unless a clock moves its watermark on (:func:`with_heartbeats`);
* one watermark shared by both topics after their union, so a quiet topic does
  not hold back output.

The event-time job places windows by the flight's own payload time instead of
the publish time, with a watermark delay of at least the largest replay jitter,
so a jittered or briefly delayed message still lands in its flight's window;
only messages later than the delay are dropped.

A broker may redeliver a message; copies share ``message_id`` and are dropped per
window by a de-duplication whose state the watermark bounds. A row too late for
one window still counts in its other, open windows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import tables
from tarmac.functions import payload as P
from tarmac.functions.jitter import MAX_JITTER_SECONDS
from tarmac.operators import aggregate, parse
from tarmac.operators.windows import assign_windows
from tarmac.plans.delay_stats import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS
from tarmac.session import move_data_files, new_work_dir, path_exists, pin_utc, remove_own_folder
from tarmac.functions.windowing import window_size_seconds
from tarmac.sources.stats_table import as_stats_rows, create_stats_table, read_stats
from tarmac.sources.window_table import PARTITION, as_window_rows, create_window_table
from tarmac.streaming.runner import NEWEST, QueryCounters, reached_watermark, run_until_caught_up, state_partitions, stream_table

log = logging.getLogger("tarmac")

PER_TOPIC = "per_topic"
ERRORS = ("record_errors", "num_flight_record_errors")
SHARED = "shared"
TIME_AHEAD = "time_ahead"
# A flight time may be this much later than its publish time, which covers clocks that differ.
MOST_AHEAD = "10 minutes"
# How long a topic may be silent before its watermark follows the clock.
QUIET = "10 minutes"


@dataclass
class StreamReport:
    """Counters of one run of a streaming statistics job, and the watermark it reached
    (None: none yet). What comes later is judged by that watermark.

    ``newest`` has the newest publish time of each topic's usable records in this run, with a watermark per
    topic. An earlier run of the job may have come further; no topic is behind ``watermark``."""

    rows_dropped_as_late: int = 0
    num_flight_record_errors: int = 0
    watermark: dt.datetime | None = None
    newest: dict[str, dt.datetime | None] = field(default_factory=dict)


@dataclass
class LiveStats:
    """A statistics job that keeps running: its queries and live counters."""

    queries: tuple[StreamingQuery, ...]
    counters: QueryCounters

    def report(self) -> StreamReport:
        """The counters so far."""
        self.counters.catch_up(*self.queries)
        return StreamReport(
            self.counters.rows_dropped_as_late(*self.queries),
            self.counters.observed(*ERRORS, *self.queries),
            reached_watermark(self.queries[0]),
            {topic: self._newest(topic) for topic in P.STATS_EVENT_TYPES},
        )

    def _newest(self, topic: str) -> dt.datetime | None:
        micros = self.counters.observed(f"newest_{topic}", NEWEST, *self.queries)
        return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros) if micros else None

    def wait(self) -> StreamReport:
        """Wait until the job ends. If one of its queries fails, the other is stopped and the failure is raised."""
        try:
            run_until_caught_up(*self.queries)
            self.counters.wait_for(*self.queries)
        finally:
            self.counters.__exit__()
        return self.report()

    def stop(self) -> StreamReport:
        for query in self.queries:
            query.stop()
        return self.wait()


def _usable_messages(messages: DataFrame, topic: str | None) -> tuple[DataFrame, DataFrame]:
    types = P.STATS_EVENT_TYPES if topic is None else (topic,)
    records = parse.message_records(messages, keep=("message_id", "publish_time"), event_types=types)
    return parse.usable(records), parse.rejected(records)


def wall_clock(spark: SparkSession) -> DataFrame:
    """A stream with the present time as ``clock``, once a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", "1").load().select(F.col("timestamp").alias("clock"))


def with_heartbeats(records: DataFrame, clock: DataFrame, quiet: str, delay: str, topic: str) -> DataFrame:
    """A topic's records with a watermark that follows the newest of them, or ``clock`` less ``quiet`` if that is later.

    Each row of the clock passes the watermark as a record of that time and is then taken out. The observation
    (how many there were) keeps Spark from taking them out before the watermark.
    """
    beats = clock.select((F.col("clock") - F.expr(f"INTERVAL {quiet}")).alias("publish_time"), F.lit(True).alias("_beat"))
    both = records.withColumn("_beat", F.lit(False)).unionByName(beats, allowMissingColumns=True)
    timed = both.withWatermark("publish_time", delay).observe(f"heartbeats_{topic}", F.count_if("_beat").alias("heartbeats"))
    return timed.where(~F.col("_beat")).drop("_beat")


def message_stats_stream(
    messages: DataFrame,
    watermark: str = PER_TOPIC,
    delay: str = "0 seconds",
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    clock: DataFrame | None = None,
    quiet: str = QUIET,
    text_keys: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(stats rows, rejected records) of a stream of departed and arrived messages.

    With a ``clock`` (a stream of times), the watermark of a topic without newer messages follows it at a distance of ``quiet``.
    ``text_keys`` leaves coordinates as text.
    """
    if watermark == PER_TOPIC:
        sides = []
        for topic in P.STATS_EVENT_TYPES:
            good, _ = _usable_messages(messages, topic)
            good = good.observe(f"newest_{topic}", F.max(F.unix_micros("publish_time")).alias(NEWEST))
            timed = good.withWatermark("publish_time", delay) if clock is None else with_heartbeats(good, clock, quiet, delay, topic)
            sides.append(timed)
        good = sides[0].unionByName(sides[1])
    elif watermark == SHARED:
        good, _ = _usable_messages(messages, None)
        good = good.withWatermark("publish_time", delay)
    else:
        raise ValueError(f"unknown watermark policy {watermark!r}")
    _, bad = _usable_messages(messages, None)
    windowed = assign_windows(good, "publish_time", window_seconds, slide_seconds)
    # Redelivered copies are dropped per window: a copy, like any row, is late
    # only for windows already closed, and each window's de-duplication state
    # is dropped once the watermark passes the window's end.
    deduped = windowed.dropDuplicates(["message_id", "window"])
    return aggregate.window_stats(deduped, text_keys=text_keys), bad


def event_time_stats_stream(
    messages: DataFrame,
    delay_seconds: int = MAX_JITTER_SECONDS,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    most_ahead: str = MOST_AHEAD,
) -> tuple[DataFrame, DataFrame]:
    """(stats rows, rejected records) of a message stream with windows on the
    payload's flight time and one watermark over both topics, ``delay_seconds``
    behind the newest flight time seen. Usable records with a blank flight time
    cannot be placed in a window and are left out. One flight dated far ahead would
    make all later ones late, so records more than ``most_ahead`` of their publish time are
    set aside before the watermark."""
    records = parse.message_records(messages, keep=("message_id", "publish_time"))
    ahead = F.col("event_ts") > F.col("publish_time") + F.expr(f"INTERVAL {most_ahead}")
    records = records.withColumn("reason", F.coalesce("reason", F.when(ahead, F.lit(TIME_AHEAD))))
    good, bad = parse.usable(records), parse.rejected(records)
    # The watermark goes on a copy of the flight time that is dropped once the
    # windows are placed: a stateful operator takes one event-time column, and
    # ``event_ts`` is still needed as the latest time of each window.
    timed = (
        good.where(F.col("event_ts").isNotNull())
        .withColumn("_clock", F.col("event_ts"))
        .withWatermark("_clock", f"{delay_seconds} seconds")
    )
    windowed = assign_windows(timed, "_clock", window_seconds, slide_seconds).drop("_clock")
    deduped = windowed.dropDuplicates(["message_id", "window"])
    return aggregate.window_stats(deduped), bad


def log_stats_stream(
    events: DataFrame,
    delay: str = "0 seconds",
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """(stats rows, rejected records) of a stream of event-log rows, notify time as
    the clock and one watermark per event type."""
    timed = events.where(F.col("notify_time").isNotNull())
    sides = []
    for event_type in P.STATS_EVENT_TYPES:
        records = parse.log_records(timed, event_types=(event_type,))
        sides.append(parse.usable(records).withWatermark("notify_time", delay))
    good = sides[0].unionByName(sides[1])
    bad = parse.rejected(parse.log_records(timed))
    windowed = assign_windows(good, "notify_time", window_seconds, slide_seconds)
    return aggregate.window_stats(windowed), bad


def appender(table: str, checkpoint: str, partitioned_by: Sequence[str] = ()):
    """A function that appends a micro-batch to a table exactly once.

    A batch is first written whole to a hidden folder of the table. If a restart finds it
    there, only moves that are still missing are made. The next batch only starts once Spark has noted
    this one as done, so it removes the folder; however long the job runs, there is one. At most one task
    for each core writes a batch, so a stream that keeps its state in more parts doesn't add a small file for each.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    done: list[str] = []

    def append(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{stream}-{batch_id:012d}"
        written = f"{table}/_batches/{name}"
        while done and done[-1] != written:
            remove_own_folder(spark, done.pop())
        if not path_exists(spark, f"{written}/_SUCCESS"):
            few = batch.coalesce(spark.sparkContext.defaultParallelism)
            few.write.mode("overwrite").partitionBy(*partitioned_by).parquet(written)
            done.append(written)
        move_data_files(spark, written, table, f"stream-{name}")

    return append


def start_stats_stream(
    stats: DataFrame,
    rejected: DataFrame,
    table: str,
    quarantine: str,
    checkpoints: str,
    available_now: bool = False,
    every: str = "10 seconds",
    window_table: bool = False,
    partitions: int | None = None,
) -> LiveStats:
    """Append closed windows to the stats table, new or existing, and set aside rejected records.

    With ``window_table`` the table keeps its windows and text keys, so that rows can be corrected later
    (``sources.window_table``).

    Both queries keep their progress in ``checkpoints``; starting again with the same folders
    resumes where the last run stopped. With ``available_now`` they end once they have caught up;
    otherwise they look for new records ``every`` so often until they are stopped. Open windows are kept in
    at most ``partitions`` parts (None: one for each core that the session has now), for as long as the checkpoint lasts.
    """
    spark = stats.sparkSession
    if window_table:
        rows, append = as_window_rows(stats), appender(table, f"{checkpoints}/stats", [PARTITION])
        create_window_table(spark, table)
    else:
        rows, append = as_stats_rows(stats), appender(table, f"{checkpoints}/stats")
        create_stats_table(spark, table)
    observed = rejected.observe(ERRORS[0], F.count_if(F.col("reason").isin(*P.DECODE_REASONS)).alias(ERRORS[1]))
    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    counters = QueryCounters(spark).__enter__()
    with state_partitions(spark, partitions):
        stats_q = (
            rows.writeStream.foreachBatch(append)
            .option("checkpointLocation", f"{checkpoints}/stats")
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )
    bad_q = (
        observed.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoints}/rejected")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    return LiveStats((stats_q, bad_q), counters)


def run_stats_stream(stats: DataFrame, rejected: DataFrame, table: str, quarantine: str, checkpoints: str) -> StreamReport:
    """Run :func:`start_stats_stream` until it has caught up with its input."""
    report = start_stats_stream(stats, rejected, table, quarantine, checkpoints, available_now=True).wait()
    log.info("stats stream: %s", report)
    return report


def _folders(spark: SparkSession, job: str, work_dir: str | None) -> dict[str, str]:
    folder = work_dir or new_work_dir(spark, job)
    return {
        "table": f"{folder}/stats_table",
        "quarantine": f"{folder}/rejected",
        "checkpoints": f"{folder}/checkpoints",
    }


def _messages_job(
    spark: SparkSession, tables_dir: str, watermark: str, job: str, work_dir: str | None, interval: float, speedup: float
) -> DataFrame:
    pin_utc(spark)
    messages = stream_table(spark, tables_dir, tables.FLIGHT_MESSAGES)
    window, slide = window_size_seconds(interval, speedup)
    stats, bad = message_stats_stream(messages, watermark, window_seconds=window, slide_seconds=slide)
    where = _folders(spark, job, work_dir)
    run_stats_stream(stats, bad, where["table"], where["quarantine"], where["checkpoints"])
    return read_stats(spark, where["table"])


def stream_airport_delays(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, interval: float = 15, speedup: float = 1
) -> DataFrame:
    """Stream the departed and arrived topics into the stats table, one watermark per
    topic; returns the table once the stream has caught up. ``interval`` (minutes) and
    ``speedup`` (of a replay) set the window size."""
    return _messages_job(spark, tables_dir, PER_TOPIC, "stream_airport_delays", work_dir, interval, speedup)


def stream_airport_delays_shared_watermark(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, interval: float = 15, speedup: float = 1
) -> DataFrame:
    """As :func:`stream_airport_delays` with one watermark shared by both topics."""
    return _messages_job(spark, tables_dir, SHARED, "stream_airport_delays_shared_watermark", work_dir, interval, speedup)


def stream_airport_delays_event_time(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    delay_seconds: int = MAX_JITTER_SECONDS,
) -> DataFrame:
    """Stream the departed and arrived topics into the stats table with windows on
    the flight's own time and a watermark ``delay_seconds`` (default: the largest
    replay jitter) behind the newest flight time; returns the table once the
    stream has caught up."""
    pin_utc(spark)
    messages = stream_table(spark, tables_dir, tables.FLIGHT_MESSAGES)
    stats, bad = event_time_stats_stream(messages, delay_seconds)
    where = _folders(spark, "stream_airport_delays_event_time", work_dir)
    run_stats_stream(stats, bad, where["table"], where["quarantine"], where["checkpoints"])
    return read_stats(spark, where["table"])


def stream_airport_delays_from_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream statistics straight from event-log files as they land, notify time as
    the clock; returns the stats table once the stream has caught up."""
    pin_utc(spark)
    events = stream_table(spark, tables_dir, tables.FLIGHT_EVENTS)
    stats, bad = log_stats_stream(events)
    where = _folders(spark, "stream_airport_delays_from_log", work_dir)
    run_stats_stream(stats, bad, where["table"], where["quarantine"], where["checkpoints"])
    return read_stats(spark, where["table"])
