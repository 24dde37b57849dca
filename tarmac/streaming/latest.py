"""Keep the newest stats row per airport up to date as stats rows stream in.

Each micro-batch is merged into a latest-row table (an upsert keyed by airport)
under the batch's epoch id. The merge is a maximum, so how the input is split
into micro-batches does not change the table, and an epoch replayed after a
restart is recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import tables
from tarmac.plans.serving import LatestTable, read_latest_table
from tarmac.session import new_work_dir, pin_utc
from tarmac.sources.stats_table import LATEST_SCHEMA
from tarmac.streaming.runner import run_until_caught_up, stream_table


def merge_stream_into_latest(stats: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    """Start a query that merges every micro-batch of ``stats`` into ``table_dir``."""

    table: dict[str, LatestTable] = {}

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if "t" not in table:
            table["t"] = LatestTable(batch.sparkSession, table_dir)
        table["t"].merge(batch, f"epoch={epoch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        stats.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def stream_latest_per_airport(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the stats table as a stream and keep a latest-row-per-airport table that
    the map reads; returns that table once the stream has caught up."""
    pin_utc(spark)
    folder = work_dir or new_work_dir(spark, "stream_latest_per_airport")
    options = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    stats = stream_table(spark, tables_dir, tables.DELAY_STATS, **options)
    query = merge_stream_into_latest(stats, f"{folder}/latest", f"{folder}/checkpoint")
    run_until_caught_up(query)
    latest = read_latest_table(spark, f"{folder}/latest")
    return latest if latest is not None else spark.createDataFrame([], LATEST_SCHEMA)
