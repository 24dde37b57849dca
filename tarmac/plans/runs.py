"""Per-run jobs: window sizes from typed options, replay plans and per-run statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.functions import jitter as J
from tarmac.functions.payload import ROUTED_EVENT_TYPES
from tarmac.operators import aggregate, parse, runs
from tarmac.operators.quarantine import set_aside
from tarmac.operators.windows import assign_windows
from tarmac.plans.delay_stats import RECORD_REASONS, write_records
from tarmac.session import pin_utc, run_folder


def window_sizes_from_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's sliding window size and slide in seconds, or ``valid = false``."""
    opts = tables.read_table(spark, tables_dir, tables.RUN_OPTIONS)
    return runs.with_window_sizes(opts).select("run_id", "window_seconds", "slide_seconds", "valid")


def counts_in_ranges(rows: DataFrame, ranges: DataFrame, counts: dict[str, Column], time_col: str = "notify_time") -> DataFrame:
    """For each ``run_id`` of ``ranges``, how many rows satisfy each of ``counts`` from ``range_start`` to before ``range_end`` (whole seconds).

    A count is the running total at the end of the range less the one at its start, so a run looks up two
    places, however wide its range, and is never joined with the rows between them. Totals run over days
    first (a row for each) and then over the seconds within a day, which no task orders more than.
    """
    seconds = rows.groupBy(F.date_trunc("second", time_col).alias("time")).agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    ends = F.array(*[F.struct(F.col(c).alias("time"), F.lit(sign).alias("sign")) for c, sign in (("range_start", -1), ("range_end", 1))])
    asked = ranges.where(F.col("range_start") < F.col("range_end")).select("run_id", F.explode(ends).alias("end")).select("run_id", "end.*")
    both = seconds.where(F.col("time").isNotNull()).unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("time"))

    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("day").agg(*[F.sum(name).alias(name) for name in counts])
    carried = days.select("day", *[F.sum(name).over(earlier_days).alias(f"{name}_carried") for name in counts])
    # A range's end comes before the rows of its own second: neither end counts them as earlier.
    so_far = Window.partitionBy("day").orderBy("time", F.col("sign").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    today = both.select("run_id", "sign", "day", *[F.sum(name).over(so_far).alias(name) for name in counts]).where("sign IS NOT NULL")
    total = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_carried", F.lit(0))
    return today.join(carried, "day").groupBy("run_id").agg(*[F.sum(F.col("sign") * total(name)).alias(name) for name in counts])


def replay_plan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run, how many log rows its range would replay to each topic and how
    many (unknown event types) would block it; null counts for an unreadable range."""
    pin_utc(spark)
    opts = runs.with_ranges(tables.read_table(spark, tables_dir, tables.RUN_OPTIONS))
    log = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS).select("event", "notify_time")
    event = F.col("event")
    kinds = {t: event == t for t in ("departed", "arrived", "wheelsoff")} | {"unknown": ~event.isin(*ROUTED_EVENT_TYPES)}
    counts = counts_in_ranges(log, opts.where("valid_range"), kinds)
    out = opts.select("run_id", "valid_range").join(counts, "run_id", "left")
    known = [F.when(F.col("valid_range"), F.coalesce(F.col(c), F.lit(0).cast("long"))).alias(c) for c in kinds]
    return out.select("run_id", "valid_range", *known)


def delay_stats_per_run(
    spark: SparkSession,
    tables_dir: str,
    seed: int = J.DEFAULT_SEED,
    work_dir: str | None = None,
) -> DataFrame:
    """For each usable submitted run: replay its range with its jitter, then compute
    the airport statistics with the window size derived from its options.

    Runs with unusable options or ranges are set aside with a reason before any
    work; log rows that cannot be parsed are set aside too. The log is parsed once
    and then joined to the runs whose ranges hold each row.
    """
    pin_utc(spark)
    folder = run_folder(spark, "delay_stats_per_run", work_dir)
    opts = runs.with_ranges(runs.with_window_sizes(tables.read_table(spark, tables_dir, tables.RUN_OPTIONS)))
    checked = opts.withColumn("reason", runs.option_reason())
    set_aside(checked.where(F.col("reason").isNotNull()), f"{folder}/rejected_runs", (runs.BAD_OPTIONS, runs.BAD_RANGE), name="runs")
    good_runs = checked.where(F.col("reason").isNull()).select(
        "run_id", "jitter", "window_seconds", "slide_seconds", "range_start", "range_end"
    )
    # Only rows that some run replays are parsed.
    first, last = good_runs.agg(F.unix_micros(F.min("range_start")), F.unix_micros(F.max("range_end"))).first()
    time = F.col("notify_time")
    log = tables.read_table(spark, tables_dir, tables.FLIGHT_EVENTS).where((time >= F.timestamp_micros(F.lit(first))) & (time < F.timestamp_micros(F.lit(last))))
    records = write_records(spark, parse.log_records(log, keep=("event_id", "notify_time")), folder)
    replayed = runs.rows_in_runs(records, good_runs).withColumn(
        "publish_time", J.add_seconds(F.col("notify_time"), J.jitter_seconds(F.col("event_id"), F.col("jitter"), seed))
    )
    set_aside(parse.rejected(replayed), f"{folder}/rejected", RECORD_REASONS, name="delay_stats_per_run")
    windowed = assign_windows(parse.usable(replayed), "publish_time", F.col("window_seconds"), F.col("slide_seconds"))
    return aggregate.window_stats(windowed, group=["run_id"])
