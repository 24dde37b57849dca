"""Jobs on how punctual airports are: a report by airport and day, and what the map showed at each take-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.functions import payload as P
from tarmac.operators.serving import ORDER
from tarmac.plans.delay_stats import airport_delay_stats
from tarmac.plans.flights import FLIGHT_KEY, flight_timeline
from tarmac.session import pin_utc

SHOWN = ("timestamp", "dep_delay", "arr_delay")


def airport_punctuality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals with their mean, median and 90th-percentile delays per airport and flight date, per airport
    (``flight_date`` null), per date (``airport`` null) and overall (both null).

    A percentile is the smallest delay that so many of the group's delays don't exceed. Delays are whole or tenths of minutes,
    so a partition sends few distinct ones for each group, also for an airport with a third of all flights.
    """
    sides = F.array(
        F.struct(F.col("origin").alias("airport"), F.lit("dep").alias("side"), F.col("dep_delay").alias("delay")),
        F.struct(F.col("destination").alias("airport"), F.lit("arr").alias("side"), F.col("arr_delay").alias("delay")),
    )
    rows = flight_timeline(spark, tables_dir).select("flight_date", F.explode(sides).alias("s")).select("flight_date", "s.*")
    known = rows.where(F.col("delay").isNotNull() & ~F.isnan("delay"))

    def measures(side: str, count: str) -> list[Column]:
        here = f"CASE WHEN side = '{side}' THEN delay END"
        return [
            F.expr(f"count({here})").alias(count),
            F.expr(f"avg({here})").alias(f"{side}_mean"),
            F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {here})").alias(f"{side}_median"),
            F.expr(f"percentile_disc(0.9) WITHIN GROUP (ORDER BY {here})").alias(f"{side}_p90"),
        ]

    report = known.cube("airport", "flight_date").agg(*measures("dep", "departures"), *measures("arr", "arrivals"))
    return report.where("departures + arrivals > 0")


def newest_before(lookups: DataFrame, stats: DataFrame) -> DataFrame:
    """``lookups`` (airport, time and further columns) with ``shown``: the airport's newest stats row, by the order of the latest view,
    of the windows that had ended by then; null if there was none.

    Rows are compared day by day: each airport's days first, then the windows and lookups within a day. So no
    task orders more than a day of one airport, and nothing is joined by a range.
    """
    rows = stats.groupBy("airport", F.col("window_end").alias("time")).agg(F.max(F.struct(*ORDER)).alias("best"))
    marked = rows.withColumn("asks", F.lit(False)).unionByName(lookups.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    events = marked.withColumn("day", F.to_date("time"))
    earlier_days = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("airport", "day").agg(F.max("best").alias("best")).select("airport", "day", F.max("best").over(earlier_days).alias("carried"))
    so_far = Window.partitionBy("airport", "day").orderBy("time", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    today = events.withColumn("today", F.max("best").over(so_far)).where("asks")
    return today.join(days, ["airport", "day"]).select(*lookups.columns, F.greatest("today", "carried").alias("shown"))


def take_offs(log: DataFrame) -> DataFrame:
    """event_id, takeoff_time, origin and destination of the log's take-offs, each event once."""
    fields = P.split_fields(F.col("event_data"))
    rows = log.where((F.col("event") == "wheelsoff") & F.col("notify_time").isNotNull()).select("event_id", "notify_time", fields.alias("f"))
    places = [P.field(F.col("f"), FLIGHT_KEY[c]).alias(c) for c in ("origin", "destination")]
    full = rows.where(F.size("f") >= FLIGHT_KEY["destination"])
    return full.select("event_id", F.col("notify_time").alias("takeoff_time"), *places).dropDuplicates(["event_id"])


def airport_delays_at_takeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each take-off, the time and delays that the map showed at that moment for both of its airports (null: nothing yet)."""
    pin_utc(spark)
    flown = take_offs(tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS))
    ends = F.array(*[F.struct(F.col(c).alias("airport"), F.lit(c).alias("role")) for c in ("origin", "destination")])
    lookups = flown.withColumn("end", F.explode(ends)).select("*", F.col("takeoff_time").alias("time"), "end.*").drop("end")
    found = newest_before(lookups, airport_delay_stats(spark, tables_dir))

    def shown(role: str) -> list[Column]:
        value = F.max(F.when(F.col("role") == role, F.col("shown")))
        return [value[c].alias(f"{role}_{'time' if c == 'timestamp' else c}") for c in SHOWN]

    return found.groupBy("event_id", "takeoff_time", "origin", "destination").agg(*shown("origin"), *shown("destination"))
