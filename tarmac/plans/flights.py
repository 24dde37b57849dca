"""Jobs on whole flights: the timeline of each flight, and an event log made from completed flights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.functions import payload as P
from tarmac.operators import parse
from tarmac.operators.quarantine import set_aside
from tarmac.plans.delay_stats import write_records
from tarmac.session import pin_utc, run_folder

# Positions in the payload of the fields that together name one flight.
FLIGHT_KEY = {
    "flight_date": 1,
    "carrier": 2,
    "flight_number": 5,
    "origin": 9,
    "destination": 13,
    "scheduled_departure": 14,
}
WHEELS_OFF_TIME = 18
FLIGHT_FIELDS = 32
# For each event of a flight: where its time stands, and which fields aren't known yet when it happens.
EVENT_TIMES = {"departed": P.DEPARTED.time, "wheelsoff": WHEELS_OFF_TIME, "arrived": P.ARRIVED.time}
NOT_YET_KNOWN = {"departed": (18, 19, 20, 22, 23), "wheelsoff": (19, 20, 22, 23), "arrived": ()}


def timeline_events(log: DataFrame, further: Mapping[int, str] | None = None) -> DataFrame:
    """The usable departed, wheelsoff and arrived rows of the log: flight key, event, time, delay and notify_time.

    ``further`` names payload fields to keep as text, by position.
    """
    staged = log.where(F.col("event").isin(*P.ROUTED_EVENT_TYPES)).select(
        "event_id", "event", "notify_time", P.split_fields(F.col("event_data")).alias("_fields")
    )
    event, fields = F.col("event"), F.col("_fields")
    wheels_off = P.parse_time(P.field(fields, WHEELS_OFF_TIME))
    in_air = event == "wheelsoff"
    rows = staged.select(
        "event_id",
        "event",
        "notify_time",
        *[P.field(fields, position).alias(name) for name, position in FLIGHT_KEY.items()],
        *[P.field(fields, position).alias(name) for position, name in (further or {}).items()],
        F.when(in_air, wheels_off).otherwise(P.parse_time(P.pick(event, "time", fields))).alias("time"),
        F.when(~in_air, P.to_delay(P.pick(event, "delay", fields))).alias("delay"),
        F.when(in_air, F.when(wheels_off.isNull(), F.lit(P.BAD_TIMESTAMP)))
        .otherwise(P.record_reason(event, fields, F.size(fields)))
        .alias("reason"),
    )
    return parse.usable(parse.observe_reasons(rows, "flight_timeline"))


def newest(value: str, event: str) -> F.Column:
    """``value`` of a flight's row of that event; of several rows, the one with the greatest id counts."""
    return F.max_by(value, F.when(F.col("event") == event, F.col("event_id")))


def flight_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight: how far it got, when, and how much delay it gained or made up on the way.

    The events of a flight meet in one aggregate. If an event was logged several times, its row
    with the greatest id counts.
    """
    pin_utc(spark)
    events = timeline_events(tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS))
    flights = events.groupBy(*FLIGHT_KEY).agg(
        *[newest("time", e).alias(f"{e}_time") for e in EVENT_TIMES],
        newest("delay", "departed").alias("dep_delay"),
        newest("delay", "arrived").alias("arr_delay"),
        *[F.count_if(F.col("event") == e).alias(f"_{e}") for e in EVENT_TIMES],
    )
    last = F.when(F.col("_arrived") > 0, F.lit("arrived")).when(F.col("_wheelsoff") > 0, F.lit("wheelsoff")).otherwise(F.lit("departed"))
    return flights.select(
        *FLIGHT_KEY,
        last.alias("last_event"),
        *[f"{e}_time" for e in EVENT_TIMES],
        "dep_delay",
        "arr_delay",
        (F.col("arr_delay") - F.col("dep_delay")).alias("delay_change"),
    )


def events_of_flights(flights: DataFrame) -> DataFrame:
    """flight_id, event, notify_time and event_data of up to three events per flight.

    ``flights`` has a flight_id and the 32 ``fields`` of each flight's record. An event without a
    real time gives no row; fields that weren't known when it happened are empty.
    """
    fields = F.col("fields")

    def event_row(event: str) -> F.Column:
        hidden = [position - 1 for position in NOT_YET_KNOWN[event]]
        known = F.transform(fields, lambda text, i: F.when(i.isin(*hidden), F.lit("")).otherwise(text)) if hidden else fields
        return F.struct(
            F.lit(event).alias("event"),
            P.parse_time(P.field(fields, EVENT_TIMES[event])).alias("notify_time"),
            F.array_join(known, ",").alias("event_data"),
        )

    rows = flights.select("flight_id", F.explode(F.array(*[event_row(e) for e in EVENT_TIMES])).alias("row"))
    return rows.select("flight_id", "row.*").where(F.col("notify_time").isNotNull())


def build_event_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """A replayable event log from completed flights (the log's arrived rows stand for them).

    The log is written partitioned by notify date; flight records that fail a check are set aside
    with the first reason. Returns the log as written.
    """
    pin_utc(spark)
    folder = run_folder(spark, "build_event_log", work_dir)
    log = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS)
    parsed = parse.log_records(log, keep=("event_id", "event_data"), event_types=("arrived",))
    records = write_records(spark, parsed.select("event_id", "event_data", "reason"), folder)
    set_aside(parse.rejected(records), f"{folder}/rejected", P.RECORD_REASONS, name="build_event_log")
    fields = F.slice(P.split_fields(F.col("event_data")), 1, FLIGHT_FIELDS)
    flights = parse.usable(records).select(F.col("event_id").alias("flight_id"), fields.alias("fields")).distinct()
    rows = events_of_flights(flights).withColumn("notify_date", F.to_date("notify_time"))
    rows.hint("rebalance", "notify_date").write.partitionBy("notify_date").parquet(f"{folder}/event_log")
    return spark.read.schema(rows.schema).parquet(f"{folder}/event_log").drop("notify_date")
