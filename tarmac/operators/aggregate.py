"""Per-window airport statistics: side aggregates, their combination and the fused form.

For each window and airport key, where the key is the exact text of the airport
code, latitude and longitude (``48.7`` and ``48.700`` are different keys), the job
reports the mean departure delay, the mean arrival delay, the latest event time of
either side and the number of events.

:func:`window_stats` takes windowed records: one aggregate with conditional measures, so
Spark plans a partial aggregate, one shuffle on the group key and a final aggregate, with no
join. Streams use it. Batch jobs use :func:`pane_window_stats`, which gives the same rows but adds
up each record once, in the stretch between two window bounds that holds it (its pane), and
then puts the few sums of panes together to windows. :func:`cogroup_sides` keeps the two sides apart in
one row, and :func:`side_aggregates` has a row for each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.windows import pane_columns, pane_windows, window_columns

KEY = ["airport", "latitude", "longitude"]
WINDOW = ["window_start", "window_end"]
STATS_COLUMNS = [
    "airport",
    "latitude",
    "longitude",
    "timestamp",
    "dep_delay",
    "arr_delay",
    "num_flights",
]
WINDOWED_STATS_COLUMNS = WINDOW + STATS_COLUMNS
# A mean at or below this is treated as missing, as is a NaN mean.
MISSING_MEAN = -998.0


def kept_mean(mean: Column) -> Column:
    """A side's mean, or null when the side is empty, NaN or at the missing sentinel."""
    return F.when(~F.isnan(mean) & (mean > F.lit(MISSING_MEAN)), mean)


def coordinate(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def side_aggregates(records: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per event type, window and key: mean delay, latest time and row count."""
    group = group if group is not None else []
    agg = records.groupBy(*group, "event_type", "window", *KEY).agg(
        F.avg("delay").alias("mean_delay"),
        F.max("event_ts").alias("last_time"),
        F.count(F.lit(1)).alias("flight_count"),
    )
    return agg.select(
        *group, "event_type", *window_columns(), *KEY, "mean_delay", "last_time", "flight_count"
    )


def cogroup_sides(records: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per window and key with each side's mean delay, latest time and count;
    all three are null for a side without rows.

    Both sides are measured in one aggregate over the windowed records, so the input is
    read and shuffled once and nothing is joined.
    """
    group = group if group is not None else []

    def side(name: str, prefix: str) -> list[Column]:
        here = F.col("event_type") == name
        return [
            F.avg(F.when(here, F.col("delay"))).alias(f"{prefix}_delay"),
            F.max(F.when(here, F.col("event_ts"))).alias(f"{prefix}_timestamp"),
            F.nullif(F.count_if(here), F.lit(0)).alias(f"{prefix}_num_flights"),
        ]

    measures = [*side("arrived", "arr"), *side("departed", "dep")]
    combined = records.groupBy(*group, "window", *KEY).agg(*measures)
    return combined.select(
        *group, *window_columns(), *KEY, *[f"{p}_{m}" for p in ("arr", "dep") for m in ("delay", "timestamp", "num_flights")]
    )


def finish_cogrouped(cogrouped: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Stats rows from combined sides: sentinel rule, later time, summed counts."""
    group = group if group is not None else []
    return cogrouped.select(
        *group,
        *WINDOW,
        "airport",
        coordinate(F.col("latitude")).alias("latitude"),
        coordinate(F.col("longitude")).alias("longitude"),
        F.greatest("arr_timestamp", "dep_timestamp").alias("timestamp"),
        kept_mean(F.col("dep_delay")).alias("dep_delay"),
        kept_mean(F.col("arr_delay")).alias("arr_delay"),
        (F.coalesce("arr_num_flights", F.lit(0)) + F.coalesce("dep_num_flights", F.lit(0)))
        .cast("long")
        .alias("num_flights"),
    )


def window_stats(records: DataFrame, group: list[str] | None = None, text_keys: bool = False) -> DataFrame:
    """The statistics of windowed flight records in one aggregate.

    ``records`` carries ``event_type``, the ``window`` struct, the text key, ``delay``
    and ``event_ts``. ``group`` adds leading grouping columns (a run id). With ``text_keys``
    the coordinates stay the text that rows are grouped by.
    """
    group = group if group is not None else []
    is_dep = F.col("event_type") == "departed"
    is_arr = F.col("event_type") == "arrived"
    agg = records.groupBy(*group, "window", *KEY).agg(
        F.avg(F.when(is_dep, F.col("delay"))).alias("_dep_mean"),
        F.avg(F.when(is_arr, F.col("delay"))).alias("_arr_mean"),
        F.max("event_ts").alias("timestamp"),
        F.count(F.lit(1)).alias("num_flights"),
    )
    return agg.select(
        *group,
        *window_columns(),
        *(KEY if text_keys else ["airport", *[coordinate(F.col(c)).alias(c) for c in KEY[1:]]]),
        "timestamp",
        kept_mean(F.col("_dep_mean")).alias("dep_delay"),
        kept_mean(F.col("_arr_mean")).alias("arr_delay"),
        "num_flights",
    )


def pane_window_stats(records: DataFrame, clock: str, window_seconds: int, slide_seconds: int) -> DataFrame:
    """The rows of :func:`window_stats` for records with a time column ``clock`` and no ``window`` yet.

    However many windows cover a record, it enters one aggregate and one shuffle, as a part of its pane's sums. In a log
    without order, a partition has few records for each pane, so this shuffle carries most of them and copies
    would multiply it. A busy airport has far more records than panes; what is then copied into each window is small.
    """
    timed = records.where(F.col(clock).isNotNull()).withColumns(pane_columns(clock, window_seconds, slide_seconds))
    sides = {"dep": F.col("event_type") == "departed", "arr": F.col("event_type") == "arrived"}
    delays = {side: F.when(here, F.col("delay")) for side, here in sides.items()}
    panes = timed.groupBy("pane_start", "pane_in_rest", *KEY).agg(
        *[F.sum(d).alias(f"{side}_sum") for side, d in delays.items()],
        *[F.count(d).alias(f"{side}_count") for side, d in delays.items()],
        F.max("event_ts").alias("timestamp"),
        F.count(F.lit(1)).alias("num_flights"),
    )
    windowed = panes.withColumn("window", F.explode(pane_windows(window_seconds, slide_seconds)))
    agg = windowed.groupBy("window", *KEY).agg(
        *[F.try_divide(F.sum(f"{side}_sum"), F.sum(f"{side}_count")).alias(f"{side}_mean") for side in sides],
        F.max("timestamp").alias("timestamp"),
        F.sum("num_flights").alias("num_flights"),
    )
    return agg.select(
        *window_columns(),
        "airport",
        coordinate(F.col("latitude")).alias("latitude"),
        coordinate(F.col("longitude")).alias("longitude"),
        "timestamp",
        kept_mean(F.col("dep_mean")).alias("dep_delay"),
        kept_mean(F.col("arr_mean")).alias("arr_delay"),
        "num_flights",
    )
