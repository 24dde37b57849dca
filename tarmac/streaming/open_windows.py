"""The windows that a running statistics job hasn't published yet, read from the state that it keeps.

Spark's state data source reads what the job's last finished batch left in its checkpoint folder, so
looking neither stops nor changes the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.aggregate import KEY, kept_mean

# What the job's aggregate (operators.aggregate.window_stats) keeps for a window and key, in its order.
_STATE = "struct<dep_sum: double, dep_count: bigint, arr_sum: double, arr_count: bigint, timestamp: timestamp, num_flights: bigint>"


def _mean(side: str) -> Column:
    return kept_mean(F.try_divide(f"state.{side}_sum", f"state.{side}_count"))


def open_windows(spark: SparkSession, checkpoint: str, watermarks: dict[str, dt.datetime | None]) -> DataFrame:
    """One row for each open window and text key with a record: counts and mean delays of both sides so far, and
    the topic it waits for.

    ``checkpoint`` is the folder of the job's statistics query and ``watermarks`` how far each topic has come
    (``LiveStats.report``). ``waiting_for`` names the topic that hasn't reached the window's end, or both.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    (aggregate,) = operators.where("operatorName = 'stateStoreSave'").select("operatorId").distinct().collect()
    kept = spark.read.format("statestore").option("operatorId", aggregate["operatorId"]).load(checkpoint)
    rows = kept.select("key.*", F.col("value").cast(_STATE).alias("state"))

    def behind(topic: str) -> Column:
        reached = watermarks.get(topic)
        return F.lit(True) if reached is None else F.lit(reached) < F.col("window.end")

    departed, arrived = behind("departed"), behind("arrived")
    return rows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *KEY,
        F.col("state.dep_count").alias("departed"),
        F.col("state.arr_count").alias("arrived"),
        _mean("dep").alias("dep_delay"),
        _mean("arr").alias("arr_delay"),
        F.when(departed & arrived, F.lit("both")).when(departed, F.lit("departed")).when(arrived, F.lit("arrived")).alias("waiting_for"),
    )
