"""A backlog of topic messages in time order, which a stream can read slice by slice.

A broker delivers a topic in order and numbers its messages. Here the messages are dealt by ranges of
publish time, and each range is sorted and written by one task, so no step handles more than a range. A
message's ``place`` is the number of its range and its position there. Positions become offsets without
gaps by adding, for each topic, how many messages the earlier ranges hold: a table with a few rows per range.

Streams take files by modification time. The files of one range get the same time, later than that of
the range before, so a stream that takes some files at a time never sees a message whose windows an
earlier batch has closed. (Object stores that keep no settable times hand out files as they were written.)
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.replay import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from tarmac.streaming.runner import stream_folder

ORDER = ("publish_time", "event_id")
# monotonically_increasing_id has the number of the partition above this bit, and the row's position below it.
POSITION_BITS = 33
SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("place", T.LongType())])
MILLISECONDS_APART = 1000


def write_backlog(messages: DataFrame, folder: str) -> None:
    """Write messages to ``folder``: ``topics`` has a sub-folder for each topic, ``slices`` the offsets at which ranges begin."""
    spark = messages.sparkSession
    dealt = messages.select(*MESSAGE_COLUMNS).repartitionByRange(*ORDER).sortWithinPartitions("topic", *ORDER)
    dealt.withColumn("place", F.monotonically_increasing_id()).write.partitionBy("topic").parquet(f"{folder}/topics")
    _date_files_by_slice(spark, f"{folder}/topics")

    held = _with_slice(spark.read.schema(SCHEMA).parquet(f"{folder}/topics")).groupBy("topic", "slice")
    earlier = Window.partitionBy("topic").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = held.agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("messages"))
    before = F.coalesce(F.sum("messages").over(earlier), F.lit(0))
    begins.select("topic", "slice", (before - F.col("first")).alias("shift")).write.parquet(f"{folder}/slices")


def _with_slice(messages: DataFrame) -> DataFrame:
    return messages.withColumn("slice", F.shiftright("place", POSITION_BITS))


def _date_files_by_slice(spark: SparkSession, topics_dir: str) -> None:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(topics_dir)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for topic in fs.listStatus(base):
        if topic.isDirectory():
            for file in fs.listStatus(topic.getPath()):
                if number := re.match(r"part-(\d+)-", file.getPath().getName()):
                    found.append((int(number[1]), file.getPath()))
    slices = {number: i for i, number in enumerate(sorted({number for number, _ in found}))}
    start = int(time.time() * 1000) - len(slices) * MILLISECONDS_APART
    for number, path in found:
        fs.setTimes(path, start + slices[number] * MILLISECONDS_APART, -1)


def _numbered(messages: DataFrame, folder: str) -> DataFrame:
    """The messages with their ``offset``. The slices are as many as the tasks that wrote them, for each topic, so they are broadcast."""
    slices = messages.sparkSession.read.schema("topic string, slice bigint, shift bigint").parquet(f"{folder}/slices")
    placed = _with_slice(messages).join(F.broadcast(slices), ["topic", "slice"])
    return placed.withColumn("offset", F.col("place") + F.col("shift")).select("offset", *MESSAGE_COLUMNS)


def read_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """All messages with their ``offset`` in their topic: 0, 1, 2 and so on by publish time, then event id."""
    return _numbered(spark.read.schema(SCHEMA).parquet(f"{folder}/topics"), folder)


def stream_backlog(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The messages as a stream in time order, ``files_per_batch`` at a time, with topic and offset as ``message_id``."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    messages = stream_folder(spark, f"{folder}/topics", SCHEMA, **options)
    return _numbered(messages, folder).withColumn("message_id", F.struct("topic", "offset"))
