"""Published statistics by window and text key, in which corrected rows replace wrong ones.

The table is partitioned by the hour in which windows start. A correction rewrites only the hours that it
touches, in two steps: their new content is written whole to a folder of the table first, and then takes
their place by dynamic partition overwrite. A correction that stops in the second step has all its content on
disk; given the same name again, it repeats just that step. Corrections don't run while the job
still publishes windows of the same hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import path_exists

KEY = ["window_start", "airport", "latitude", "longitude"]
SCHEMA = (
    "window_start timestamp, window_end timestamp, airport string, latitude string, longitude string, "
    "timestamp timestamp, dep_delay double, arr_delay double, num_flights bigint, repaired boolean"
)
COLUMNS = [c.strip().split(" ")[0] for c in SCHEMA.split(",")]
PARTITION = "window_hour"


def as_window_rows(stats: DataFrame, repaired: bool = False) -> DataFrame:
    """Statistics with windows and text keys as rows of the table."""
    return stats.withColumn("repaired", F.lit(repaired)).select(*COLUMNS, F.date_format("window_start", "yyyy-MM-dd-HH").alias(PARTITION))


def create_window_table(spark: SparkSession, path: str) -> None:
    """An empty table, unless there is one."""
    if not path_exists(spark, path):
        as_window_rows(spark.createDataFrame([], SCHEMA)).write.partitionBy(PARTITION).parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMA}, {PARTITION} string").parquet(path)


def read_window_stats(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path).select(*COLUMNS)


def apply_repairs(path: str, repairs: DataFrame, name: str) -> None:
    """Put corrected rows in the place of the table's rows with the same window and text key, or add them.

    ``name`` stands for this correction: applying it again, whether it was finished or not, changes nothing more.
    Keys are compared with null equal to null.
    """
    spark, staged = repairs.sparkSession, f"{path}/_repairs/{name}"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        corrected = as_window_rows(repairs, repaired=True)
        hours = corrected.select(PARTITION).distinct()
        # A join on the partition column reads only the folders of the hours to be rewritten.
        touched = _read(spark, path).join(F.broadcast(hours), PARTITION, "left_semi")
        marked = corrected.select(*[F.col(c).alias(f"_{c}") for c in KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
        kept = touched.join(marked, same, "left_anti")
        kept.unionByName(corrected).write.mode("overwrite").partitionBy(PARTITION).parquet(staged)
    content = _read(spark, staged).hint("rebalance", PARTITION)
    content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)
