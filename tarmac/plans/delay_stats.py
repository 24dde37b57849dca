"""Windowed airport delay statistics over the stored event log or topic messages."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.functions import payload as P
from tarmac.functions.windowing import window_size_seconds
from tarmac.operators import aggregate, parse
from tarmac.operators.quarantine import any_counted, set_aside
from tarmac.operators.windows import assign_windows, window_columns
from tarmac.session import pin_utc, run_folder

log = logging.getLogger("tarmac")

DEFAULT_WINDOW_SECONDS, DEFAULT_SLIDE_SECONDS = window_size_seconds(15, 1)
SIX_HOUR_WINDOW_SECONDS, SIX_HOUR_SLIDE_SECONDS = window_size_seconds(360, 1)
RECORD_REASONS = P.RECORD_REASONS


@dataclass
class StatsPlan:
    """The statistics of one input and the rows it had to set aside (both lazy)."""

    stats: DataFrame
    rejected: DataFrame


def log_stats_records(events: DataFrame, clock: str = "notify_time") -> DataFrame:
    """Flight records of the log's departed and arrived rows, each with its reason."""
    if clock == "notify_time":
        events = events.where(F.col("notify_time").isNotNull())
    return parse.log_records(events, keep=("event_id", "notify_time"))


def stats_of_log_records(
    records: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    clock: str = "notify_time",
    on_error: str = parse.QUARANTINE,
) -> StatsPlan:
    stats = aggregate.pane_window_stats(parse.usable(records, on_error), clock, window_seconds, slide_seconds)
    return StatsPlan(stats, parse.rejected(records))


def stats_from_log(
    events: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    clock: str = "notify_time",
    on_error: str = parse.QUARANTINE,
) -> StatsPlan:
    """Statistics of the log's departed and arrived rows.

    ``clock`` places rows in windows: ``notify_time`` (the default, as a broker
    would stamp them) or ``event_ts``, the flight's own time from the payload.
    """
    records = log_stats_records(events, clock)
    return stats_of_log_records(records, window_seconds, slide_seconds, clock, on_error)


def message_stats_records(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Flight records of departed and arrived messages, each with its reason."""
    keep = ("message_id", "publish_time") if dedupe else ("event_id", "publish_time")
    return parse.message_records(messages, keep=keep)


def usable_of_message_records(
    records: DataFrame, dedupe: bool = True, on_error: str = parse.QUARANTINE
) -> tuple[DataFrame, DataFrame]:
    good = parse.usable(records, on_error)
    if dedupe:
        good = good.dropDuplicates()  # copies are equal in every column: a hash aggregate, no sort
    return good, parse.rejected(records)


def usable_messages(
    messages: DataFrame, dedupe: bool = True, on_error: str = parse.QUARANTINE
) -> tuple[DataFrame, DataFrame]:
    """(usable records, rejected records) of departed and arrived messages.

    A broker may redeliver a message: copies share ``message_id`` and are counted
    once. A payload republished under a new id is a new message and counts again.
    """
    return usable_of_message_records(message_stats_records(messages, dedupe), dedupe, on_error)


def stats_of_message_records(
    records: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    dedupe: bool = True,
    on_error: str = parse.QUARANTINE,
) -> StatsPlan:
    good, bad = usable_of_message_records(records, dedupe, on_error)
    return StatsPlan(aggregate.pane_window_stats(good, "publish_time", window_seconds, slide_seconds), bad)


def stats_from_messages(
    messages: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    dedupe: bool = True,
    on_error: str = parse.QUARANTINE,
) -> StatsPlan:
    """Statistics of topic messages, windows following broker publish time."""
    records = message_stats_records(messages, dedupe)
    return stats_of_message_records(records, window_seconds, slide_seconds, dedupe, on_error)


def write_records(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Write parsed records to ``folder`` and return them as read back.

    Jobs that both set aside rejected records and aggregate the usable ones read
    this table twice instead of splitting every payload twice; the ``reason``
    test of each reader is pushed into its scan. The written table also cuts the
    lineage, so a lost executor re-reads records instead of re-parsing the input.
    """
    # A name of its own per run, so a reused working folder is never overwritten.
    written = f"{folder}/records-{uuid.uuid4().hex[:12]}"
    records.write.parquet(written)
    return spark.read.parquet(written)


def _run(
    spark: SparkSession,
    records: DataFrame,
    build: Callable[[DataFrame], StatsPlan],
    job: str,
    work_dir: str | None,
) -> DataFrame:
    """Write the statistics, set aside rejected records and return the statistics as written.

    Rejected records are counted while the statistics are computed, so an input without any is read once
    and never copied; only otherwise is it read again to set them aside.
    """
    folder = run_folder(spark, job, work_dir)
    found = Observation(job)
    stats = build(records.observe(found, *[F.count_if(F.col("reason") == r).alias(r) for r in RECORD_REASONS])).stats
    stats.write.parquet(f"{folder}/stats")
    bad = parse.rejected(records)
    if not any_counted(found):
        bad = spark.createDataFrame([], bad.schema)
    counts = set_aside(bad, f"{folder}/rejected", RECORD_REASONS, name=job)
    errors = sum(counts.get(r, 0) for r in P.DECODE_REASONS)
    log.info("%s: num_flight_record_errors=%d", job, errors)
    return spark.read.schema(stats.schema).parquet(f"{folder}/stats")


def airport_delay_stats(
    spark: SparkSession,
    tables_dir: str,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    work_dir: str | None = None,
) -> DataFrame:
    """Per airport key and sliding window over the event log: mean departure and
    arrival delay, latest event time and event count (900 s windows by 450 s).

    Unusable departed and arrived rows are set aside with their reason; the count
    of records too short to read is logged as ``num_flight_record_errors``.
    """
    pin_utc(spark)
    events = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS)
    return _run(
        spark,
        log_stats_records(events),
        lambda records: stats_of_log_records(records, window_seconds, slide_seconds),
        "airport_delay_stats",
        work_dir,
    )


def airport_delay_stats_6h(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The flagship statistics with a 360-minute averaging interval (21600 s by 10800 s)."""
    return airport_delay_stats(
        spark, tables_dir, SIX_HOUR_WINDOW_SECONDS, SIX_HOUR_SLIDE_SECONDS, work_dir
    )


def airport_delay_stats_event_time(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """The flagship statistics with windows placed by the payload's flight time.

    Rows with a blank payload time cannot be placed and are left out; the notify
    time may be null.
    """
    pin_utc(spark)
    events = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS)
    return _run(
        spark,
        log_stats_records(events, clock="event_ts"),
        lambda records: stats_of_log_records(records, clock="event_ts"),
        "airport_delay_stats_event_time",
        work_dir,
    )


def airport_delay_stats_from_topics(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """The flagship statistics over stored topic messages (bytes, publish-time windows)."""
    pin_utc(spark)
    messages = tables.read_table(spark, tables_dir, tables.FLIGHT_MESSAGES)
    return _run(
        spark,
        message_stats_records(messages),
        stats_of_message_records,
        "airport_delay_stats_from_topics",
        work_dir,
    )


def _windowed_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS)
    events = events.where(F.col("notify_time").isNotNull())
    records = parse.usable(parse.log_records(events))
    return assign_windows(records, "notify_time", DEFAULT_WINDOW_SECONDS, DEFAULT_SLIDE_SECONDS)


def side_window_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type, window and airport key: mean delay, latest time and count,
    before the two sides are combined (no sentinel rule; coordinates stay text)."""
    pin_utc(spark)
    sides = aggregate.side_aggregates(_windowed_log_records(spark, tables_dir))
    return sides.select(
        "event_type", *aggregate.WINDOW, *aggregate.KEY, "mean_delay", "last_time", "flight_count"
    )


def cogroup_arr_dep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival and departure aggregates of each window and key side by side, keeping
    keys seen on one side only."""
    pin_utc(spark)
    return aggregate.cogroup_sides(_windowed_log_records(spark, tables_dir)).select(
        *aggregate.WINDOW,
        *aggregate.KEY,
        "arr_delay",
        "arr_timestamp",
        "arr_num_flights",
        "dep_delay",
        "dep_timestamp",
        "dep_num_flights",
    )


def window_sliding(
    spark: SparkSession,
    tables_dir: str,
    interval_minutes: float = 41,
    speedup: float = 10,
) -> DataFrame:
    """Every epoch-aligned sliding window covering each log row's notify time.

    The sizes come from the averaging interval and speed-up (41 minutes at 10x
    gives 245 s windows sliding by 122 s, so a row falls in two or three windows).
    """
    pin_utc(spark)
    size, slide = window_size_seconds(interval_minutes, speedup)
    events = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS).select("event_id", "notify_time")
    return assign_windows(events, "notify_time", size, slide).select("event_id", *window_columns())


def jittered_replay_delay_stats(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-04-01 06:00:00 UTC",
    end: str = "2025-04-15 00:00:00 UTC",
    seed: int = 42,
    work_dir: str | None = None,
) -> DataFrame:
    """End to end: replay the log with uniform jitter to per-type topic folders, then
    compute the windowed statistics on the jittered publish times.

    Each replayed log row is its own message, so repeated log rows count twice.
    """
    from tarmac.functions.jitter import UNIFORM
    from tarmac.operators.replay import read_topics
    from tarmac.plans.event_log import replay_to_topics

    pin_utc(spark)
    folder = run_folder(spark, "jittered_replay_delay_stats", work_dir)
    log = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS)
    replay_to_topics(spark, log, f"{folder}/topics", f"{folder}/rejected_log", start, end, UNIFORM, seed)
    messages = read_topics(spark, f"{folder}/topics", P.STATS_EVENT_TYPES)
    return _run(
        spark,
        message_stats_records(messages, dedupe=False),
        lambda records: stats_of_message_records(records, dedupe=False),
        "jittered_replay_delay_stats",
        folder,
    )


def backfill_delay_stats(
    spark: SparkSession,
    tables_dir: str,
    stats_table: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Append the flagship statistics of the event log to the stats table at
    ``stats_table`` (created if absent), in its seven columns; nothing is merged or
    de-duplicated. Returns the whole table after the append."""
    from tarmac.sources.stats_table import append_stats, read_stats

    stats = airport_delay_stats(spark, tables_dir, work_dir=work_dir)
    append_stats(stats, stats_table)
    return read_stats(spark, stats_table)
