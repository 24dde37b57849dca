"""Jobs on topic messages and parsed records: typed records, set-aside messages,
error counters, repeated payloads and airports with several coordinate texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.functions import payload as P
from tarmac.operators import parse
from tarmac.operators.quarantine import set_aside
from tarmac.plans.delay_stats import RECORD_REASONS
from tarmac.session import pin_utc, run_folder


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    messages = tables.read_table(spark, tables_dir, tables.FLIGHT_MESSAGES)
    return parse.message_records(messages, keep=("message_id", "publish_time"))


def parse_flight_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight records of the usable departed and arrived messages, one per
    delivered row, with airport and coordinates kept as their exact text."""
    return parse.usable(_records(spark, tables_dir)).select(
        "message_id", *parse.RECORD_COLUMNS, "publish_time"
    )


def quarantine_flight_messages(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Departed and arrived messages that cannot become records, each with the first
    check it fails; written with their payload to a quarantine folder."""
    pin_utc(spark)
    messages = tables.read_table(spark, tables_dir, tables.FLIGHT_MESSAGES)
    records = parse.message_records(messages, keep=("message_id", "topic", "data", "publish_time", "attributes"))
    bad = parse.rejected(records).select("message_id", "topic", "data", "publish_time", "attributes", "reason")
    folder = run_folder(spark, "quarantine_flight_messages", work_dir)
    set_aside(bad, f"{folder}/rejected", RECORD_REASONS, name="quarantine_flight_messages")
    return spark.read.parquet(f"{folder}/rejected").select("message_id", "topic", "publish_time", "reason")


def parse_error_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``num_flight_record_errors`` per topic: messages that cannot be decoded or are
    too short (bad delays, coordinates and times are not counted)."""
    records = _records(spark, tables_dir)
    decode_error = F.col("reason").isin(*P.DECODE_REASONS)
    counts = records.agg(
        *[
            F.count_if(decode_error & (F.col("event_type") == t)).alias(t)
            for t in P.STATS_EVENT_TYPES
        ]
    )
    pairs = ", ".join(f"'{t}', `{t}`" for t in P.STATS_EVENT_TYPES)
    return counts.selectExpr(
        f"stack({len(P.STATS_EVENT_TYPES)}, {pairs}) AS (topic, num_flight_record_errors)"
    )


def repeated_message_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once in a topic, by redelivery (same message id)
    or republishing (new id), since each delivery counts as a flight."""
    pin_utc(spark)
    messages = tables.read_table(spark, tables_dir, tables.FLIGHT_MESSAGES)
    # Short hashes find the few rows that may repeat; only those are grouped by their bytes.
    hashed = messages.withColumn("_hash", F.xxhash64("topic", "data"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    groups = hashed.join(repeated, "_hash", "left_semi").groupBy("topic", "data").agg(
        F.count_distinct("message_id").alias("messages"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )
    return groups.where(F.col("deliveries") > 1)


def airport_coordinate_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes whose usable log records carry more than one coordinate text
    (``48.7`` beside ``48.700``), which splits their statistics into separate keys."""
    pin_utc(spark)
    events = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS)
    records = parse.usable(parse.log_records(events, keep=()))
    pairs = records.groupBy("airport", "latitude", "longitude").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over one row per coordinate text, so even the busiest airport's part is small.
    texts = F.count(F.lit(1)).over(Window.partitionBy("airport"))
    return pairs.withColumn("_texts", texts).where("_texts > 1").drop("_texts")
