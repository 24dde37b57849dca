"""Names of the stored tables and how to read them from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_EVENTS = "flight_events"
FLIGHT_MESSAGES = "flight_messages"
BROKER_RECORDS = "broker_records"
DELAY_STATS = "delay_stats"
RUN_OPTIONS = "run_options"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
