"""Event-log jobs: scan, time range, jitter, replay to topics, validation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.functions import jitter as J
from tarmac.functions import payload as P
from tarmac.functions.payload import ROUTED_EVENT_TYPES, STATS_EVENT_TYPES
from tarmac.functions.text import bound_value
from tarmac.operators import replay
from tarmac.operators.quarantine import any_counted, set_aside
from tarmac.operators.windows import MICROS
from tarmac.session import pin_utc, run_folder
from tarmac.sources.backlog import read_backlog, write_backlog

LOG_COLUMNS = ["event_id", "event", "notify_time", "event_data"]
# The replay's default span: the workshop's replay window.
REPLAY_START = "2025-04-01 06:00:00 UTC"
REPLAY_END = "2025-04-15 00:00:00 UTC"
VALIDATION_REASONS = (
    replay.UNKNOWN_EVENT,
    replay.NULL_NOTIFY_TIME,
    P.TOO_FEW_FIELDS,
    P.BAD_DELAY,
    P.BAD_COORDINATE,
    P.BAD_TIMESTAMP,
)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS)


def scan_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event type, notify time and payload of every stored log row, keyed by id."""
    return _log(spark, tables_dir).select(*LOG_COLUMNS)


def filter_time_range(
    spark: SparkSession,
    tables_dir: str,
    start: str | dt.datetime = "2025-04-05 00:00:00 UTC",
    end: str | dt.datetime = "2025-04-12 00:00:00 UTC",
) -> DataFrame:
    """Log rows whose unjittered notify time lies in ``[start, end)``."""
    return replay.in_range(_log(spark, tables_dir), start, end).select(*LOG_COLUMNS)


def _jittered(spark: SparkSession, tables_dir: str, mode: str, seed: int) -> DataFrame:
    log = _log(spark, tables_dir).select("event_id", "event", "notify_time")
    return replay.with_jitter(log, mode, seed)


def jitter_uniform(spark: SparkSession, tables_dir: str, seed: int = J.DEFAULT_SEED) -> DataFrame:
    """Every log row delayed by a repeatable uniform 91 to 120 seconds."""
    return _jittered(spark, tables_dir, J.UNIFORM, seed)


def jitter_exponential(spark: SparkSession, tables_dir: str, seed: int = J.DEFAULT_SEED) -> DataFrame:
    """Every log row delayed by a repeatable truncated exponential 91 to 229 seconds."""
    return _jittered(spark, tables_dir, J.EXPONENTIAL, seed)


def replay_slice(
    log: DataFrame, start: str | dt.datetime, end: str | dt.datetime, jitter: str | None, seed: int
) -> DataFrame:
    """The replay's selection: rows in range on the unjittered time, their notify
    time replaced by the jittered one."""
    picked = replay.in_range(log, start, end)
    jittered = replay.with_jitter(picked, jitter, seed)
    return jittered.select(
        "event_id", "event", F.col("jittered_time").alias("notify_time"), "event_data"
    )


def replay_query_slice(
    spark: SparkSession,
    tables_dir: str,
    start: str | dt.datetime = REPLAY_START,
    end: str | dt.datetime = REPLAY_END,
    jitter: str | None = J.UNIFORM,
    seed: int = J.DEFAULT_SEED,
) -> DataFrame:
    """Rows in range with jittered notify time, in jittered time order (ties by id)."""
    rows = replay_slice(_log(spark, tables_dir), start, end, jitter, seed)
    return rows.orderBy("notify_time", "event_id")


def routable_slice(
    log: DataFrame,
    quarantine_dir: str,
    start: str | dt.datetime,
    end: str | dt.datetime,
    jitter: str | None,
    seed: int,
    write: Callable[[DataFrame], None],
) -> None:
    """Hand the messages of a time range of the log to ``write``, and set aside rows of an unknown event type with a reason.

    Unroutable rows are counted while the messages are written, so a log with none is read once; only
    otherwise is the range read again to set them aside.
    """
    rows = replay_slice(log, start, end, jitter, seed)
    reasons = (replay.UNKNOWN_EVENT, replay.NULL_NOTIFY_TIME)
    obs = Observation("replay")
    reason = replay.unroutable_reason()
    write(replay.to_messages(rows.observe(obs, *[F.count_if(reason == r).alias(r) for r in reasons])))
    bad = replay.unroutable(rows)
    if not any_counted(obs):
        bad = log.sparkSession.createDataFrame([], bad.schema)
    set_aside(bad, quarantine_dir, reasons, name="replay")


def replay_to_topics(
    spark: SparkSession,
    log: DataFrame,
    topics_dir: str,
    quarantine_dir: str,
    start: str | dt.datetime,
    end: str | dt.datetime,
    jitter: str | None = None,
    seed: int = J.DEFAULT_SEED,
) -> DataFrame:
    """Route a time range of the log to one topic folder per event type.

    Rows of an unknown event type are set aside with a reason. Returns the
    messages as read back from the topic folder.
    """
    routable_slice(log, quarantine_dir, start, end, jitter, seed, lambda messages: replay.write_topics(messages, topics_dir))
    return replay.read_topics(spark, topics_dir)


def publish_ordered_replay(
    spark: SparkSession,
    tables_dir: str,
    start: str | dt.datetime = REPLAY_START,
    end: str | dt.datetime = REPLAY_END,
    speedup: float = 60,
    jitter: str | None = None,
    seed: int = J.DEFAULT_SEED,
    work_dir: str | None = None,
) -> DataFrame:
    """Replay a time range of the event log in time order: each topic's messages numbered from 0, with the seconds after
    the replay's start at which each is due at ``speedup``. A stream reads the backlog slice by slice
    (:func:`tarmac.sources.backlog.stream_backlog` on the folder's ``backlog``)."""
    folder = run_folder(spark, "publish_ordered_replay", work_dir)
    routable_slice(
        _log(spark, tables_dir), f"{folder}/rejected", start, end, jitter, seed, lambda messages: write_backlog(messages, f"{folder}/backlog")
    )
    since_start = F.unix_micros("publish_time") - F.unix_micros(F.lit(bound_value(start)))
    due = (since_start / MICROS / speedup).alias("due_seconds")
    return read_backlog(spark, f"{folder}/backlog").select("topic", "offset", "event_id", "data", "publish_time", "attributes", due)


def replay_event_log(
    spark: SparkSession,
    tables_dir: str,
    start: str | dt.datetime = REPLAY_START,
    end: str | dt.datetime = REPLAY_END,
    jitter: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Replay a time range of the event log to per-type topic folders, each
    message stamped with its notify time."""
    folder = run_folder(spark, "replay_event_log", work_dir)
    return replay_to_topics(
        spark, _log(spark, tables_dir), f"{folder}/topics", f"{folder}/rejected", start, end, jitter
    )


def validation_reason() -> F.Column:
    """First reason a log row cannot be replayed or counted, or null."""
    event = F.col("event")
    stats_reason = F.when(event.isin(*STATS_EVENT_TYPES), F.col("_record_reason"))
    return (
        F.when(~event.isin(*ROUTED_EVENT_TYPES), F.lit(replay.UNKNOWN_EVENT))
        .when(F.col("notify_time").isNull(), F.lit(replay.NULL_NOTIFY_TIME))
        .otherwise(stats_reason)
    )


def invalid_log_rows(log: DataFrame) -> DataFrame:
    """Every log row that fails a check, with all its columns and the first reason."""
    fields = P.split_fields(F.col("event_data"))
    staged = log.withColumn("_fields", fields)
    record_reason = P.record_reason(F.col("event"), F.col("_fields"), F.size("_fields"))
    checked = staged.withColumn("_record_reason", record_reason).withColumn("reason", validation_reason())
    # Observing the reasons keeps the filter below from being pushed under the
    # split, which would split each payload once per checked field.
    observed = checked.drop("_fields", "_record_reason").observe(
        "event_log_reasons", *[F.count_if(F.col("reason") == r).alias(r) for r in VALIDATION_REASONS]
    )
    return observed.where(F.col("reason").isNotNull())


def validate_event_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Log rows that replay or statistics cannot use, each with its first reason.

    The failing rows are written with all their columns to a quarantine folder
    and the count per reason is reported beside them.
    """
    pin_utc(spark)
    bad = invalid_log_rows(tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS))
    folder = run_folder(spark, "validate_event_log", work_dir)
    set_aside(bad, f"{folder}/rejected", VALIDATION_REASONS, name="validate_event_log")
    return spark.read.parquet(f"{folder}/rejected").select("event_id", "event", "reason")


