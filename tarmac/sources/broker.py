"""Records as a broker's consumer delivers them, landed as stored topic messages."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.operators.quarantine import set_aside
from tarmac.session import path_exists, pin_utc, run_folder

RECORD_KEY = ["topic", "partition", "offset"]
LANDED_SCHEMA = (
    "topic string, partition int, offset bigint, data binary, publish_time timestamp, attributes map<string,string>"
)
LANDED_COLUMNS = [*RECORD_KEY, "data", "publish_time", "attributes"]
NO_VALUE = "no_value"


def header_map(headers: Column) -> Column:
    """A record's headers as text by key; the last of entries with one key counts.

    Entries without a key, or whose value is missing or isn't UTF-8, are left out.
    """
    text = lambda entry: entry["value"].cast("string")
    kept = F.filter(headers, lambda e: e["key"].isNotNull() & F.coalesce(F.is_valid_utf8(text(e)), F.lit(False)))
    from_end = F.reverse(kept["key"])
    last = F.filter(kept, lambda e, i: F.array_position(from_end, e["key"]) == F.size(kept) - i)
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], text(e))))


def as_messages(records: DataFrame, *more: Column) -> DataFrame:
    """Every broker record as a topic message, known by its topic, partition and offset, with
    ``more`` columns. A missing value is an empty payload, which parsing finds too short."""
    return records.select(
        F.struct(*RECORD_KEY).alias("message_id"),
        "topic",
        F.coalesce("value", F.lit("").cast("binary")).alias("data"),
        F.col("timestamp").alias("publish_time"),
        *more,
    )


def to_topic_messages(records: DataFrame) -> DataFrame:
    """Broker records with a value as topic messages, each record once."""
    once = records.where(F.col("value").isNotNull()).dropDuplicates(RECORD_KEY)
    return once.select(
        *RECORD_KEY,
        F.col("value").alias("data"),
        F.col("timestamp").alias("publish_time"),
        header_map(F.col("headers")).alias("attributes"),
    )


def _in_ranges_of(records: DataFrame) -> Column:
    """Whether a landed message lies in the offset range that ``records`` cover in its topic and partition. There
    is one range for each partition of the broker, and Parquet skips files and row groups outside of all of them."""
    ranges = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    tests = [
        (F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & F.col("offset").between(r["first"], r["last"])
        for r in ranges.sort("topic", "partition").collect()
    ]
    while len(tests) > 1:  # in pairs, so that the expression stays shallow
        tests = [reduce(or_, tests[i : i + 2]) for i in range(0, len(tests), 2)]
    return tests[0] if tests else F.lit(False)


def land_records(records: DataFrame, topics_dir: str) -> DataFrame:
    """Add the records that ``topics_dir`` doesn't hold yet, one sub-folder per topic; returns all that it holds.

    Of what has landed before, only the offsets that the records cover are read.
    """
    spark = records.sparkSession
    if path_exists(spark, topics_dir):
        landed = spark.read.schema(LANDED_SCHEMA).parquet(topics_dir)
        records = records.join(landed.where(_in_ranges_of(records)).select(*RECORD_KEY), RECORD_KEY, "left_anti")
    to_topic_messages(records).write.mode("append").partitionBy("topic").parquet(topics_dir)
    return spark.read.schema(LANDED_SCHEMA).parquet(topics_dir).select(*LANDED_COLUMNS)


def land_broker_messages(
    spark: SparkSession, tables_dir: str, topics_dir: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Land the broker's records as topic messages in ``topics_dir`` (default: a new folder), so
    that every job on topics can run on them. Records without a value are set aside."""
    pin_utc(spark)
    folder = run_folder(spark, "land_broker_messages", work_dir)
    records = tables.read_table(spark, tables_dir, tables.BROKER_RECORDS)
    empty = records.where(F.col("value").isNull()).withColumn("reason", F.lit(NO_VALUE))
    set_aside(empty, f"{folder}/rejected", (NO_VALUE,), name="land_broker_messages")
    return land_records(records, topics_dir or f"{folder}/topics")
