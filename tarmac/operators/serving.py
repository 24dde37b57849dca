"""Serving the stats table: one airport's history, the newest row per airport,
the data behind the maps, and merging new stats rows into a latest-row table.

"Newest" orders rows by ``timestamp``, then ``num_flights``, ``arr_delay``,
``dep_delay``, ``latitude``, ``longitude``, all descending, with nulls losing
every comparison; ties on all of them are identical rows, so any copy wins.
Spark orders structs field by field with nulls first, so the maximum of a struct
of those columns is exactly that winner. As an aggregate it is combined partially
on every partition before the shuffle, so an airport holding a third of the
table still sends one row per partition, and the same expression runs in a
streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import location_label

ORDER = ["timestamp", "num_flights", "arr_delay", "dep_delay", "latitude", "longitude"]
VIEW_COLUMNS = [
    "airport",
    "arr_delay",
    "dep_delay",
    "timestamp",
    "latitude",
    "longitude",
    "num_flights",
    "location",
]


def latest_per_airport(stats: DataFrame) -> DataFrame:
    """The newest stats row of each airport code (exact text), without location."""
    best = stats.groupBy("airport").agg(F.max(F.struct(*ORDER)).alias("_best"))
    return best.select("airport", *[F.col(f"_best.{c}").alias(c) for c in ORDER])


def with_location(latest: DataFrame) -> DataFrame:
    """Add the ``"lat,lon"`` label and put the columns in view order."""
    return latest.withColumn("location", location_label("latitude", "longitude")).select(
        *VIEW_COLUMNS
    )


def latest_view(stats: DataFrame) -> DataFrame:
    return with_location(latest_per_airport(stats))


def map_metrics(view: DataFrame) -> DataFrame:
    """Arrival delay, departure delay and flight count per location label."""
    return view.groupBy("location").agg(
        F.sum("arr_delay").alias("arr_delay"),
        F.sum("dep_delay").alias("dep_delay"),
        F.sum("num_flights").alias("num_flights"),
    )


def history(stats: DataFrame, airport: str) -> DataFrame:
    """Every stats row of one airport code, oldest first (null times first)."""
    return stats.where(F.col("airport") == F.lit(airport)).orderBy(F.col("timestamp").asc_nulls_first())


def busiest_airport(stats: DataFrame) -> str | None:
    """The airport code with the most stats rows (ties: the smallest code)."""
    top = stats.groupBy("airport").count().orderBy(F.desc("count"), "airport").first()
    return None if top is None else top["airport"]


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of stats rows into a latest-row table.

    Each airport's best batch row replaces the stored row when it wins against it
    and is inserted when none is stored. Since "wins" is a maximum, merging is
    associative, commutative and idempotent: batches may arrive in any order and
    merging one twice changes nothing.
    """
    rows = batch.select("airport", *ORDER)
    if current is not None:
        rows = rows.unionByName(current.select("airport", *ORDER))
    return latest_view(rows)
