"""Route the event log to per-type topic folders continuously, as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import tables
from tarmac.operators import replay
from tarmac.session import new_work_dir, pin_utc
from tarmac.streaming.runner import run_until_caught_up, stream_table


def replay_stream(events: DataFrame, topics_dir: str, quarantine: str, checkpoints: str, available_now: bool = True):
    """Start the routing query and the query that sets aside unroutable rows."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    routed = (
        replay.to_messages(events)
        .select(*replay.MESSAGE_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("topic")
        .option("path", topics_dir)
        .option("checkpointLocation", f"{checkpoints}/topics")
        .trigger(**trigger)
        .start()
    )
    rejected = (
        replay.unroutable(events)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoints}/rejected")
        .trigger(**trigger)
        .start()
    )
    return routed, rejected


def stream_replay_to_topics(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Read the event log as a stream and route each row to its event type's topic
    folder, stamped with its notify time; returns the topic folders' messages."""
    pin_utc(spark)
    folder = work_dir or new_work_dir(spark, "stream_replay_to_topics")
    events = stream_table(spark, tables_dir, tables.FLIGHT_EVENTS)
    run_until_caught_up(*replay_stream(events, f"{folder}/topics", f"{folder}/rejected", f"{folder}/checkpoints"))
    return replay.read_topics(spark, f"{folder}/topics")
