"""Submitted runs: their window sizes, their time ranges, and the log rows they replay."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import parse_bound
from tarmac.functions.windowing import window_sizes

log = logging.getLogger("tarmac")

BUCKET_SECONDS = 86_400
FINE_BUCKET_SECONDS = 3_600
# Largest number of (run, day) rows joined by broadcasting the run side: about
# 100 bytes each, so at most some 20 MB is sent to every executor.
BROADCAST_RUN_BUCKETS = 200_000

BAD_OPTIONS = "bad_options"
BAD_RANGE = "bad_range"


def with_window_sizes(runs: DataFrame) -> DataFrame:
    """Add ``window_seconds``, ``slide_seconds`` and ``valid`` from the typed options."""
    size, slide, valid = window_sizes(F.col("averaging_interval"), F.col("speedup_factor"))
    return runs.withColumn("window_seconds", size).withColumn("slide_seconds", slide).withColumn(
        "valid", valid
    )


def with_ranges(runs: DataFrame) -> DataFrame:
    """Add ``range_start``, ``range_end`` and ``valid_range`` from the typed bounds."""
    start, end = parse_bound(F.col("start_time")), parse_bound(F.col("end_time"))
    return (
        runs.withColumn("range_start", start)
        .withColumn("range_end", end)
        .withColumn("valid_range", start.isNotNull() & end.isNotNull())
    )


def option_reason() -> F.Column:
    """Why a run cannot be executed, or null."""
    return F.when(~F.col("valid"), F.lit(BAD_OPTIONS)).when(~F.col("valid_range"), F.lit(BAD_RANGE))


def _bucketed_runs(runs: DataFrame, bucket_seconds: int, least: int, greatest: int) -> DataFrame:
    """Each run once per bucket that its range shares with ``[least, greatest]`` (microseconds)."""
    b = bucket_seconds * 1_000_000
    first = F.greatest(F.floor(F.unix_micros("range_start") / b), F.lit(least // b))
    last = F.least(F.floor((F.unix_micros("range_end") - 1) / b), F.lit(greatest // b))
    return runs.where(first <= last).withColumn("_bucket", F.explode(F.sequence(first, last)))


def rows_in_runs(
    rows: DataFrame,
    runs: DataFrame,
    time_col: str = "notify_time",
    broadcast_limit: int = BROADCAST_RUN_BUCKETS,
) -> DataFrame:
    """Each row once per run whose ``[range_start, range_end)`` holds its time.

    A range join done as an equi-join on time buckets plus the exact range test:
    each run is expanded to the day buckets its range touches, and each row joins
    the runs of its own day. The run side is broadcast when its expanded size,
    counted first, is within ``broadcast_limit``; otherwise both sides are
    shuffled on hour buckets, where adaptive execution splits skewed buckets.
    """
    live = runs.where(F.col("range_start") < F.col("range_end"))
    # A range may be as wide as years 1 to 9999; only the part that has rows is expanded.
    span = rows.agg(F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))).first()
    least, greatest = (0, -1) if span[0] is None else span
    day_runs = _bucketed_runs(live, BUCKET_SECONDS, least, greatest)
    n = day_runs.count()
    if n <= broadcast_limit:
        bucket_seconds, side = BUCKET_SECONDS, F.broadcast(day_runs)
    else:
        log.info("run side has %d day buckets; joining on hour buckets with a shuffle", n)
        bucket_seconds, side = FINE_BUCKET_SECONDS, _bucketed_runs(live, FINE_BUCKET_SECONDS, least, greatest)
    b = bucket_seconds * 1_000_000
    keyed = rows.where(F.col(time_col).isNotNull()).withColumn(
        "_bucket", F.floor(F.unix_micros(time_col) / b)
    )
    t = F.col(time_col)
    joined = keyed.join(side, "_bucket").where((t >= F.col("range_start")) & (t < F.col("range_end")))
    return joined.drop("_bucket")
