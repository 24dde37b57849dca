"""Operators and jobs checked by laws, exact values and plan shape."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.functions import jitter as J
from tarmac.functions.windowing import window_size_seconds
from tarmac.operators import aggregate, parse, replay, runs, serving
from tarmac.operators.windows import assign_windows, window_columns
from tarmac.plans import delay_stats, event_log, messages
from tarmac.plans import runs as plan_runs
from tarmac.plans.serving import LatestTable, airport_delay_history
from tarmac.sources.event_log import load_csv_log
from tarmac.sources.stats_table import append_stats, create_latest_view
from tarmac.tables import read_table
from tests.conftest import rows_of, tables_dir, utc
from tests.helpers import EVENTS_SCHEMA, STATS_SCHEMA, departure, write_table


@pytest.mark.parametrize(
    "interval,speedup,size,slide",
    [(15, 1, 900, 450), (360, 1, 21600, 10800), (15, 150, 6, 3), (15, 120, 7, 3), (41, 10, 245, 122), (15, 450, 2, 1)],
)
def test_window_sizes_truncate_twice(interval, speedup, size, slide):
    assert window_size_seconds(interval, speedup) == (size, slide)


@pytest.mark.parametrize("interval,speedup", [(15, 451), (15, 5000), (15, 0), (15, -2)])
def test_unusable_window_sizes_are_rejected(interval, speedup):
    with pytest.raises(ValueError):
        window_size_seconds(interval, speedup)


@pytest.mark.parametrize("sizes", ["fixed", "per_row"])
def test_odd_window_size_puts_some_rows_in_three_windows(spark, sizes):
    times = spark.createDataFrame([(s, dt.datetime.fromtimestamp(s, dt.timezone.utc)) for s in range(6)], "s long, t timestamp")
    if sizes == "fixed":
        windowed = assign_windows(times, "t", 7, 3)
    else:
        windowed = assign_windows(times.withColumn("w", F.lit(7)).withColumn("sl", F.lit(3)), "t", F.col("w"), F.col("sl"))
    counts = dict(windowed.groupBy("s").count().collect())
    assert [counts[s] for s in range(6)] == [3, 2, 2, 3, 2, 2]


def test_jitter_examples(spark):
    ids = spark.range(4).withColumnRenamed("id", "event_id")
    got = ids.select(
        "event_id",
        F.conv(F.substring(F.md5(F.concat(F.lit("42:"), F.col("event_id").cast("string"))), 1, 8), 16, 10).cast("long").alias("h"),
        J.jitter_seconds(F.col("event_id"), "uniform").alias("u"),
        J.jitter_seconds(F.col("event_id"), "exp").alias("e"),
        J.jitter_seconds(F.col("event_id"), "EXP").alias("none"),
    ).orderBy("event_id")
    assert [tuple(r) for r in got.collect()] == [
        (0, 2836948935, 110, 103, 0),
        (1, 1494077868, 101, 122, 0),
        (2, 2010484695, 105, 113, 0),
        (3, 1061633326, 98, 132, 0),
    ]


def test_jitter_ranges_and_repeatability(spark):
    folder = tables_dir("odd")
    for job, lo, hi in ((event_log.jitter_uniform, 91, 120), (event_log.jitter_exponential, 91, 229)):
        df = job(spark, folder)
        low, high = df.agg(F.min("jitter_seconds"), F.max("jitter_seconds")).first()
        assert lo <= low and high <= hi
        assert df.groupBy("event_id").agg(F.countDistinct("jitter_seconds").alias("n")).where("n > 1").count() == 0
        assert df.where(F.col("notify_time").isNull() & F.col("jittered_time").isNotNull()).count() == 0


def test_even_windows_count_every_usable_row_twice(spark):
    folder = tables_dir("odd")
    stats = delay_stats.airport_delay_stats_6h(spark, folder)
    events = read_table(spark, folder, "flight_events").where(F.col("notify_time").isNotNull())
    usable = parse.usable(parse.log_records(events)).count()
    assert stats.agg(F.sum("num_flights")).first()[0] == 2 * usable


def test_latest_view_laws(spark):
    stats = read_table(spark, tables_dir("odd"), "delay_stats")
    view = serving.latest_view(stats)
    assert view.count() == stats.select("airport").distinct().count()
    v, t = view.alias("v"), stats.alias("t")
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ["airport", *serving.ORDER]]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    assert v.join(t, cond, "left_anti").count() == 0
    older = stats.withColumn("timestamp", F.col("timestamp") - F.expr("INTERVAL 400 DAYS"))
    assert rows_of(serving.latest_view(stats.unionByName(older)).collect()) == rows_of(view.collect())


def test_merging_batches_in_any_order_equals_view_and_reruns_change_nothing(spark, scratch):
    stats = read_table(spark, tables_dir("sf0.001"), "delay_stats")
    day = F.to_date("timestamp")
    days = [r[0] for r in stats.select(day).distinct().collect()]
    batches = {str(d): stats.where(day.isNull() if d is None else day == F.lit(d)) for d in days}
    forward, backward = LatestTable(spark, f"{scratch}/a"), LatestTable(spark, f"{scratch}/b")
    for key in sorted(batches):
        forward.merge(batches[key], key)
    for key in sorted(batches, reverse=True):
        backward.merge(batches[key], key)
    assert forward.merge(batches[sorted(batches)[0]], sorted(batches)[0]) is False
    view = rows_of(serving.latest_view(stats).collect())
    assert rows_of(forward.read().collect()) == view
    assert rows_of(LatestTable(spark, f"{scratch}/b").read().collect()) == view


def test_saved_view_follows_later_appends(spark, scratch):
    table = f"{scratch}/stats_table"
    old = [("DEN", 39.86, -104.67, utc(2025, 4, 1, 6, 0), 1.0, 2.0, 3)]
    append_stats(spark.createDataFrame(old, STATS_SCHEMA), table)
    view = create_latest_view(spark, table, "flightdelays_test")
    assert [r["num_flights"] for r in view.collect()] == [3]
    new = [("DEN", 39.86, -104.67, utc(2025, 4, 2, 6, 0), 5.0, 6.0, 7)]
    append_stats(spark.createDataFrame(new, STATS_SCHEMA), table)
    assert [r["num_flights"] for r in spark.table("flightdelays_test").collect()] == [7]


def test_csv_load_round_trip_and_rejects(spark, scratch):
    folder = f"{scratch}/export"
    os.makedirs(folder)
    # Made up for the test: two good lines (quotes, commas, non-ASCII text, a null
    # time) and one whose id is not a number.
    header = "EVENT_ID,EVENT,NOTIFY_TIME,EVENT_DATA\n"
    lines = [
        '"1","departed","2025-04-01 06:00:00.123456 UTC","a,b,""quoted"",Zürich"\n',
        '"2","arrived",,"x,y"\n',
        '"4","arrived",,""\n',
        '"5","arrived",,\n',
        '"three","arrived","2025-04-01 06:00:00.000000 UTC","bad id"\n',
    ]
    with open(f"{folder}/part-0.csv", "w", encoding="utf-8") as f:
        f.write(header + "".join(lines[:4]))
    with open(f"{folder}/part-1.csv", "w", encoding="utf-8") as f:
        f.write(header + lines[4])
    loaded = load_csv_log(spark, f"{folder}/*.csv", f"{scratch}/log", f"{scratch}/rejected")
    got = sorted((r["event_id"], r["event"], r["notify_time"], r["event_data"], r["notify_date"]) for r in loaded.collect())
    assert got == [
        (1, "departed", dt.datetime(2025, 4, 1, 6, 0, 0, 123456), 'a,b,"quoted",Zürich', dt.date(2025, 4, 1)),
        (2, "arrived", None, "x,y", None),
        (4, "arrived", None, "", None),
        (5, "arrived", None, None, None),
    ]
    assert spark.read.parquet(f"{scratch}/rejected").count() == 1
    assert sorted(os.listdir(f"{scratch}/log"))[0].startswith("_") or any(
        p.startswith("notify_date=") for p in os.listdir(f"{scratch}/log")
    )


def test_csv_load_of_a_clean_export_sets_nothing_aside(spark, scratch):
    folder = f"{scratch}/export"
    os.makedirs(folder)
    # Made up for the test: one well-formed line.
    with open(f"{folder}/part-0.csv", "w", encoding="utf-8") as f:
        f.write('EVENT_ID,EVENT,NOTIFY_TIME,EVENT_DATA\n"7","departed","2025-04-02 00:00:01.000000 UTC","p"\n')
    loaded = load_csv_log(spark, f"{folder}/*.csv", f"{scratch}/log", f"{scratch}/rejected")
    assert [(r["event_id"], r["notify_date"]) for r in loaded.collect()] == [(7, dt.date(2025, 4, 2))]
    assert spark.read.parquet(f"{scratch}/rejected").count() == 0
    counts = {r["reason"]: r["rows"] for r in spark.read.json(f"{scratch}/rejected/_counts").collect()}
    assert counts == {"malformed_line": 0}


def test_replay_routes_to_one_folder_per_topic_and_empty_range_is_empty(spark, scratch):
    log = read_table(spark, tables_dir("sf0.001"), "flight_events")
    msgs = event_log.replay_to_topics(
        spark, log, f"{scratch}/topics", f"{scratch}/rejected", "2025-04-01", "2025-04-15 00:00:00 UTC"
    )
    folders = {p for p in os.listdir(f"{scratch}/topics") if p.startswith("topic=")}
    assert folders == {"topic=departed", "topic=arrived", "topic=wheelsoff"}
    assert msgs.count() == log.where(F.col("event").isin("departed", "arrived", "wheelsoff") & F.col("notify_time").isNotNull() & (F.col("notify_time") >= F.lit(utc(2025, 4, 1)))).where(F.col("notify_time") < F.lit(utc(2025, 4, 15))).count()
    empty = event_log.replay_to_topics(
        spark, log, f"{scratch}/empty", f"{scratch}/rejected2", "2025-04-02", "2025-04-01"
    )
    assert empty.count() == 0


def test_replay_sets_aside_unroutable_rows_and_counts_them(spark, scratch):
    # Made up for the test: one routable row, one of an unknown type, one with no time.
    rows = [
        (1, "departed", utc(2025, 4, 1, 7), "a"),
        (2, "taxiing", utc(2025, 4, 1, 7), "b"),
        (3, "arrived", None, "c"),
    ]
    write_table(spark, scratch, "flight_events", rows, EVENTS_SCHEMA)
    log = read_table(spark, scratch, "flight_events")
    msgs = event_log.replay_to_topics(spark, log, f"{scratch}/topics", f"{scratch}/rejected", "2025-04-01", "2025-04-02")
    assert [r["event_id"] for r in msgs.collect()] == [1]
    bad = sorted((r["event_id"], r["reason"]) for r in spark.read.parquet(f"{scratch}/rejected").collect())
    assert bad == [(2, "unknown_event")]
    counts = {r["reason"]: r["rows"] for r in spark.read.json(f"{scratch}/rejected/_counts").collect()}
    assert counts == {"unknown_event": 1, "null_notify_time": 0}
    event_log.replay_to_topics(spark, log.where("event_id = 1"), f"{scratch}/t2", f"{scratch}/r2", "2025-04-01", "2025-04-02")
    assert spark.read.parquet(f"{scratch}/r2").count() == 0


def test_history_and_replay_slice_are_ordered(spark):
    folder = tables_dir("odd")
    history = airport_delay_history(spark, folder).collect()
    times = [r["timestamp"] for r in history]
    nulls = [t for t in times if t is None]
    assert times[: len(nulls)] == nulls and times[len(nulls):] == sorted(times[len(nulls):])
    sliced = [(r["notify_time"], r["event_id"]) for r in event_log.replay_query_slice(spark, folder).collect()]
    assert sliced == sorted(sliced)


def test_range_join_strategies_agree(spark):
    folder = tables_dir("sf0.001")
    opts = runs.with_ranges(read_table(spark, folder, "run_options")).where("valid_range")
    opts = opts.select("run_id", "range_start", "range_end")
    log = read_table(spark, folder, "flight_events").select("event_id", "notify_time")
    broadcast = rows_of(runs.rows_in_runs(log, opts).select("run_id", "event_id").collect())
    shuffled = rows_of(runs.rows_in_runs(log, opts, broadcast_limit=0).select("run_id", "event_id").collect())
    brute = log.crossJoin(opts).where(
        (F.col("notify_time") >= F.col("range_start")) & (F.col("notify_time") < F.col("range_end"))
    )
    assert broadcast == shuffled == rows_of(brute.select("run_id", "event_id").collect())


def test_error_counter_has_both_topics_even_when_zero(spark, scratch):
    write_table(spark, scratch, "flight_messages", [], "message_id bigint, topic string, data binary, publish_time timestamp, attributes map<string,string>")
    got = {r["topic"]: r["num_flight_record_errors"] for r in messages.parse_error_count(spark, scratch).collect()}
    assert got == {"departed": 0, "arrived": 0}


def test_flagship_plan_aggregates_before_it_copies_rows_and_pushes_filters(spark):
    events = read_table(spark, tables_dir("sf0.001"), "flight_events")
    plan = delay_stats.stats_from_log(events).stats._jdf.queryExecution().executedPlan().toString()
    records, windows = (plan.rindex(x) for x in ("Exchange hashpartitioning(pane_start", "Exchange hashpartitioning(window"))
    assert plan.count("Exchange hashpartitioning") == 2 and windows < plan.index("Generate explode") < records
    assert "EvalPython" not in plan and "Expand" not in plan
    assert "IsNotNull(notify_time)" in plan and "In(event, [arrived,departed])" in plan
    assert "ReadSchema: struct<event:string,notify_time:timestamp,event_data:string>" in plan


def shuffled_rows(df):
    """Rows that each shuffle of a query writes, in the order they run."""
    df = df.select("*")  # a plan of its own: shuffles that have run before write nothing
    df._jdf.queryExecution().toRdd().count()
    todo, found = [df._jdf.queryExecution().executedPlan()], []
    while todo:
        node = todo.pop()
        todo += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
    return found[::-1]


@pytest.mark.parametrize("size, slide", [(60, 30), (245, 122), (7, 3), (10, 10)])
def test_panes_give_the_windows_rows_and_shuffle_less_on_a_busy_log(spark, size, slide):
    # Made-up events of two busy airports in no order: one a second each, over an hour around the epoch.
    seconds = F.col("id") * 7919 % 7200 - 3600
    busy = spark.range(7200, numPartitions=100).select(
        F.when(F.col("id") % 3 == 0, "arrived").otherwise("departed").alias("event_type"),
        F.when(F.col("id") % 2 == 0, "AAA").otherwise("BBB").alias("airport"),
        *[F.lit("1.5").alias(c) for c in ("latitude", "longitude")],
        F.when(F.col("id") % 7 > 0, (F.col("id") % 50).cast("double")).alias("delay"),
        *[F.timestamp_micros((seconds * 500_000 + 250_000).cast("long")).alias(c) for c in ("event_ts", "t")],
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        panes = aggregate.pane_window_stats(busy, "t", size, slide)
        windows = aggregate.window_stats(assign_windows(busy, "t", size, slide))
        assert rows_of(panes.collect()) == rows_of(windows.collect())
        if size == 60:
            assert shuffled_rows(panes)[0] < 0.7 * shuffled_rows(windows)[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_log_without_usable_rows_is_set_aside_whole(spark, scratch):
    write_table(spark, scratch, "flight_events", [(1, "departed", utc(2025, 4, 1), "too,short")], EVENTS_SCHEMA)
    assert delay_stats.airport_delay_stats(spark, scratch, work_dir=f"{scratch}/work").count() == 0
    (run,) = os.listdir(f"{scratch}/work")
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/work/{run}/rejected").collect()] == ["too_few_fields"]


def test_window_columns_shape(spark):
    rows = spark.createDataFrame([(utc(2025, 4, 1, 6, 7, 30),)], "t timestamp")
    got = assign_windows(rows, "t", 900, 450).select(*window_columns()).orderBy("window_start").collect()
    assert [(r[0].strftime("%H:%M:%S"), r[1].strftime("%H:%M:%S")) for r in got] == [
        ("06:00:00", "06:15:00"),
        ("06:07:30", "06:22:30"),
    ]


def test_events_schema_helper_is_valid(spark, scratch):
    write_table(spark, scratch, "flight_events", [(1, "departed", None, "x")], EVENTS_SCHEMA)
    assert replay.unroutable(read_table(spark, scratch, "flight_events")).count() == 1


def test_runs_with_the_widest_ranges_and_sizes(spark, scratch):
    """A range of years 1 to 9999 and an interval of 999999999999 minutes beside an ordinary run."""
    flight = departure("DEN", "2025-04-01 06:00:00", "5", "39.8", "-104.6")
    write_table(spark, scratch, "flight_events", [(1, "departed", utc(2025, 4, 1, 6), flight)], EVENTS_SCHEMA)
    runs_schema = "run_id long, averaging_interval string, speedup_factor string, start_time string, end_time string, jitter string"
    wide, day = ("0001-01-01 00:00:00", "9999-12-31 00:00:00"), ("2025-04-01 00:00:00", "2025-04-02 00:00:00")
    rows = [(1, "15", "1", *day, None), (2, "15", "1", *wide, None), (3, "999999999999", "1", *wide, None)]
    write_table(spark, scratch, "run_options", rows, runs_schema)
    assert {r["run_id"]: r["departed"] for r in plan_runs.replay_plan_counts(spark, scratch).collect()} == {1: 1, 2: 1, 3: 1}
    got = plan_runs.delay_stats_per_run(spark, scratch).groupBy("run_id").agg(F.count("*").alias("windows"), F.max("dep_delay").alias("delay"))
    assert {r["run_id"]: (r["windows"], r["delay"]) for r in got.collect()} == {1: (2, 5.0), 2: (2, 5.0), 3: (2, 5.0)}


def test_a_rerun_in_the_same_folder_returns_the_same_rows(spark, scratch):
    source = tables_dir("sf0.001")
    for job in (event_log.validate_event_log, event_log.replay_event_log):
        first = job(spark, source, work_dir=scratch).count()
        assert first and job(spark, source, work_dir=scratch).count() == first
