"""Corrected statistics for the windows that a live run published without their late records.

The live job closes a window once and drops what comes later. Which records those were follows from
the delivery that brought each record and from the watermark that the deliveries before it had
reached, so one batch job finds them at any time after the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.functions import payload as P
from tarmac.functions.windowing import window_size_seconds
from tarmac.operators import aggregate, parse
from tarmac.operators.windows import assign_windows, window_columns
from tarmac.session import pin_utc
from tarmac.sources.broker import as_messages


def delivery_watermarks(records: DataFrame) -> DataFrame:
    """Per ``delivery`` of usable records: the watermark ``before`` it and the ``last`` one of all.

    A watermark is the smaller of both topics' newest publish times, null while a topic has none.
    The running maxima are taken over one row for each delivery, however many records it brought.
    """
    newest = records.groupBy("delivery").agg(
        *[F.max(F.when(F.col("event_type") == t, F.col("publish_time"))).alias(t) for t in P.STATS_EVENT_TYPES]
    )
    earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def reached(deliveries) -> Column:
        sides = [F.max(t).over(deliveries) for t in P.STATS_EVENT_TYPES]
        return F.when(sides[0].isNotNull() & sides[1].isNotNull(), F.least(*sides))

    return newest.select("delivery", reached(earlier).alias("before"), reached(whole).alias("last"))


def _measures(rows: Column, prefix: str = "") -> list[Column]:
    """Both sides' mean delays and the number of flights over the records where ``rows`` holds."""

    def mean(event_type: str) -> Column:
        return aggregate.kept_mean(F.avg(F.when(rows & (F.col("event_type") == event_type), F.col("delay"))))

    return [
        mean("departed").alias(f"{prefix}dep_delay"),
        mean("arrived").alias(f"{prefix}arr_delay"),
        F.nullif(F.count_if(rows), F.lit(0)).alias(f"{prefix}num_flights"),
    ]


def late_corrections(records: DataFrame, window_seconds: int, slide_seconds: int) -> DataFrame:
    """Closed windows and airport keys that lost records: what was written and what is right.

    ``records`` are usable flight records, each once, with ``publish_time`` and their ``delivery``.
    """
    windowed = assign_windows(records, "publish_time", window_seconds, slide_seconds)
    judged = windowed.join(delivery_watermarks(records), "delivery").where(F.col("window.end") <= F.col("last"))
    late = F.coalesce(F.col("window.end") <= F.col("before"), F.lit(False))
    repaired = (
        judged.withColumn("_late", late)
        .groupBy("window", *aggregate.KEY)
        .agg(
            F.bool_or("_late").alias("_lost"),
            *_measures(~F.col("_late"), "written_"),
            F.max("event_ts").alias("timestamp"),
            *_measures(F.lit(True)),
        )
        .where("_lost")
    )
    written = ["written_dep_delay", "written_arr_delay", "written_num_flights"]
    return repaired.select(
        *window_columns(), *aggregate.KEY, *written, "timestamp", "dep_delay", "arr_delay", "num_flights"
    )


def repair_late_delay_stats(
    spark: SparkSession, tables_dir: str, interval: float = 15, speedup: float = 60, delivery: str = "hour"
) -> DataFrame:
    """For each published window and airport key that late records left wrong or missing, the
    statistics that the live job wrote (null: no row) and those over all of its records.

    ``delivery`` is the unit of receive time whose records reached the live job together.
    """
    pin_utc(spark)
    window, slide = window_size_seconds(interval, speedup)
    received = tables.read_table(spark, tables_dir, tables.BROKER_RECORDS)
    messages = as_messages(received, F.date_trunc(delivery, "received_time").alias("delivery"))
    records = parse.message_records(messages, keep=("message_id", "publish_time", "delivery"))
    return late_corrections(parse.usable(records).dropDuplicates(), window, slide)
