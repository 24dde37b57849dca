"""Name the messages that a streaming statistics job dropped as late, per window.

Spark counts the rows that a watermark drops but doesn't say which they are. Each run of the job
reports the watermark that it ended with (``StreamReport.watermark``), and Spark judges what the
next run brings by it: a usable message is dropped from every window that ends at or before that
watermark. So the dropped rows follow from the stored messages and the reported watermarks, in one
batch query, at any time after the runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import parse
from tarmac.operators.windows import assign_windows, window_columns
from tarmac.plans.delay_stats import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS

REPORT_COLUMNS = ["delivery", "message_id", "topic", "publish_time", "window_start", "window_end", "watermark"]


def late_rows(
    messages: DataFrame,
    watermarks: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
) -> DataFrame:
    """One row per dropped message and closed window, with the message's airport.

    ``messages`` are topic messages with the ``delivery`` that brought them; ``watermarks`` has,
    for each delivery, the ``watermark`` that the run before it ended with (null: none yet).
    """
    judged = messages.join(watermarks.where(F.col("watermark").isNotNull()), "delivery")
    keep = ("delivery", "message_id", "topic", "publish_time", "watermark")
    good = parse.usable(parse.message_records(judged, keep=keep))
    windowed = assign_windows(good, "publish_time", window_seconds, slide_seconds)
    late = windowed.where(F.col("window.end") <= F.col("watermark"))
    return late.select("delivery", "message_id", "topic", "publish_time", *window_columns(), "watermark", "airport")


def summarize_late_drops(rows: DataFrame) -> DataFrame:
    """Per airport and UTC publish day: how many messages were dropped from at least
    one closed window, how many (message, window) rows were dropped, and by how many
    seconds the watermark had passed each window's end when the message came.

    A watermark delay larger than the current delay plus ``max_miss_seconds`` would
    have kept every one of that day's rows for the airport. One aggregate, partially
    combined before its shuffle on (airport, day).
    """
    miss = F.col("watermark").cast("long") - F.col("window_end").cast("long")
    return rows.groupBy("airport", F.to_date("publish_time").alias("day")).agg(
        F.count_distinct("message_id").alias("late_messages"),
        F.count(F.lit(1)).alias("missed_windows"),
        F.min(miss).alias("min_miss_seconds"),
        F.avg(miss).alias("mean_miss_seconds"),
        F.max(miss).alias("max_miss_seconds"),
    )
