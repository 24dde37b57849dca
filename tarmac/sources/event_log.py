"""The event log as stored: loading CSV exports into a date-partitioned Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.quarantine import set_aside

CSV_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("notify_time", T.TimestampType()),
        T.StructField("event_data", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)
LOG_SCHEMA = "event_id bigint, event string, notify_time timestamp, event_data string, notify_date date"
# Exported notify times: microseconds, then the zone name.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS z"
MALFORMED_LINE = "malformed_line"
REJECTED_SCHEMA = "event_id bigint, line string, reason string"


def read_csv_log(spark: SparkSession, pattern: str) -> DataFrame:
    """Every CSV file matching ``pattern`` read with the declared log schema.

    Files have a header line and double-quoted fields with inner quotes doubled,
    so commas, quotes and non-ASCII text inside the payload survive. Lines that do
    not fit the schema keep their raw text in ``_corrupt_record``. Records never
    span lines, so each file is split across tasks.
    """
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        # Only an unquoted empty field is null. This character, which no export holds, keeps a quoted
        # empty payload ("") as empty text.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("enforceSchema", False)
        .csv(pattern)
    )


def load_csv_log(spark: SparkSession, pattern: str, table_dir: str, rejected_dir: str) -> DataFrame:
    """Load CSV exports into the event log table, partitioned by UTC notify date.

    Lines that do not fit the schema are set aside with their text and counted.
    The load writes the table while counting such lines, so a clean export is
    read once; only when some are found are the files read again for their text.
    Returns the table as written.
    """
    raw = read_csv_log(spark, pattern)
    corrupt = F.col("_corrupt_record").isNotNull()
    obs = Observation("load_event_log_csv")
    checked = raw.observe(obs, F.count_if(corrupt).alias(MALFORMED_LINE))
    good = checked.where(~corrupt).select(
        "event_id", "event", "notify_time", "event_data", F.to_date("notify_time").alias("notify_date")
    )
    # Rows of a date are brought together first, so files follow the data's size, not tasks times dates.
    good.hint("rebalance", "notify_date").write.mode("append").partitionBy("notify_date").parquet(table_dir)
    if obs.get[MALFORMED_LINE]:
        bad = raw.where(corrupt).select(
            "event_id", F.col("_corrupt_record").alias("line"), F.lit(MALFORMED_LINE).alias("reason")
        )
    else:
        bad = spark.createDataFrame([], REJECTED_SCHEMA)
    set_aside(bad, rejected_dir, (MALFORMED_LINE,), name="load_event_log_csv")
    return read_log_table(spark, table_dir)


def read_log_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The date-partitioned log table; a filter on ``notify_date`` prunes folders."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_dir)
