"""Replay an event log: select a time range, jitter it, and route rows to topics.

A topic is a folder of Parquet messages partitioned by ``topic`` (one
sub-folder per event type), the file-backed form of a broker topic that both
batch and streaming readers can consume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import jitter as J
from tarmac.functions.payload import ROUTED_EVENT_TYPES
from tarmac.functions.text import bound_value, event_timestamp_text

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("topic", T.StringType()),
    ]
)
MESSAGE_COLUMNS = ["event_id", "topic", "data", "publish_time", "attributes"]
UNKNOWN_EVENT = "unknown_event"
NULL_NOTIFY_TIME = "null_notify_time"


def in_range(
    df: DataFrame,
    start: str | dt.datetime,
    end: str | dt.datetime,
    time_col: str = "notify_time",
    date_col: str = "notify_date",
) -> DataFrame:
    """Rows with ``start <= time < end`` on the unjittered time; null times drop out.

    When the log is stored partitioned by date, a matching predicate on the date
    column lets Spark skip whole partitions; the time predicate reaches the
    Parquet reader either way.
    """
    lo, hi = bound_value(start), bound_value(end)
    cond = (F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi))
    if date_col in df.columns:
        cond = cond & F.col(date_col).between(F.lit(lo.date()), F.lit(hi.date()))
    return df.where(cond)


def with_jitter(
    df: DataFrame,
    mode: str | F.Column | None,
    seed: int = J.DEFAULT_SEED,
    id_col: str = "event_id",
    time_col: str = "notify_time",
) -> DataFrame:
    """Add ``jitter_seconds`` and ``jittered_time`` (null when the time is null)."""
    seconds = J.jitter_seconds(F.col(id_col), mode, seed)
    return df.withColumn("jitter_seconds", seconds).withColumn(
        "jittered_time", J.add_seconds(F.col(time_col), F.col("jitter_seconds"))
    )


def to_messages(df: DataFrame, time_col: str = "notify_time") -> DataFrame:
    """Log rows of a routed type as topic messages stamped with ``time_col``."""
    routed = df.where(F.col("event").isin(*ROUTED_EVENT_TYPES) & F.col(time_col).isNotNull())
    publish = F.col(time_col)
    return routed.select(
        "event_id",
        F.col("event").alias("topic"),
        F.encode(F.col("event_data"), "UTF-8").alias("data"),
        publish.alias("publish_time"),
        F.create_map(F.lit("EventTimeStamp"), event_timestamp_text(publish)).alias("attributes"),
    )


def unroutable_reason(time_col: str = "notify_time") -> F.Column:
    """Why a log row cannot become a message; null when it can."""
    return F.when(~F.col("event").isin(*ROUTED_EVENT_TYPES), F.lit(UNKNOWN_EVENT)).when(
        F.col(time_col).isNull(), F.lit(NULL_NOTIFY_TIME)
    )


def unroutable(df: DataFrame, time_col: str = "notify_time") -> DataFrame:
    """Log rows that cannot become messages, with a reason."""
    return df.withColumn("reason", unroutable_reason(time_col)).where(F.col("reason").isNotNull())


def write_topics(messages: DataFrame, folder: str) -> None:
    """Append messages to one sub-folder per topic."""
    messages.select(*MESSAGE_COLUMNS).write.mode("append").partitionBy("topic").parquet(folder)


def read_topics(spark: SparkSession, folder: str, topics: tuple[str, ...] | None = None) -> DataFrame:
    """Messages of a topic folder; asking for some topics reads only their sub-folders."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return df.select(*MESSAGE_COLUMNS)
