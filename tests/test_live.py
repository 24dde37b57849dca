"""The live job on deliveries of broker records, and the repair of what it published.
All records here are made up for the tests."""

import datetime as dt
import os
import time
from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tarmac.operators import parse
from tarmac.plans.repair import late_corrections
from tarmac.sources.broker import as_messages
from tarmac.sources.stats_table import read_stats
from tarmac.streaming.live import start_live_stats
from tarmac.streaming.open_windows import open_windows
from tarmac.streaming.runner import stream_folder
from tests.helpers import arrival, at, departure

SCHEMA = "offset bigint, topic string, partition int, value binary, timestamp timestamp"
PLACE = ("39.86", "-104.67")


def dep(t, delay):
    return ("departed", departure("DEN", f"2015-01-01 {t:%H:%M:%S}", str(delay), *PLACE).encode(), t)


def arr(t, delay):
    return ("arrived", arrival("DEN", f"2015-01-01 {t:%H:%M:%S}", str(delay), *PLACE).encode(), t)


# The arrival at 06:02 comes after the window ending 06:07:30 has closed; the next one is still open.
DELIVERIES = [
    [dep(at(6, 1), 10), arr(at(6, 5), -4), ("arrived", None, at(6, 5))],
    [dep(at(6, 8), 20), arr(at(6, 9), 1)],
    [arr(at(6, 2), 8)],
    [dep(at(6, 20), 0), arr(at(6, 20), 0)],
]


def records(spark, number):
    rows = [(10 * number + i, topic, 0, value, t) for i, (topic, value, t) in enumerate(DELIVERIES[number])]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def test_live_job_goes_on_after_a_stop_and_keeps_its_view_current(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA).schema
    os.mkdir(f"{scratch}/in")
    late = errors = 0
    for run in ((0, 1), (2, 3)):
        inbox = stream_folder(spark, f"{scratch}/in", schema, recursiveFileLookup="true")
        live = start_live_stats(inbox, f"{scratch}/job", view="live_delays", every="0 seconds")
        for number in run:
            records(spark, number).coalesce(1).write.parquet(f"{scratch}/in/{number}")
            for query in live.queries:
                query.processAllAvailable()
            assert all(query.isActive for query in live.queries)
        report = live.stop()
        late, errors = late + report.rows_dropped_as_late, errors + report.num_flight_record_errors
    rows = {(r["dep_delay"], r["arr_delay"], r["num_flights"]) for r in read_stats(spark, f"{scratch}/job/stats_table").collect()}
    assert rows == {(10.0, -4.0, 2), (15.0, 5 / 3, 5)}
    assert (late, errors) == (2, 1)  # Spark counts the late record and its copy
    (latest,) = spark.table("live_delays").collect()
    assert latest["num_flights"] == 5
    spark.sql("DROP VIEW live_delays")


def started(spark, scratch, **options):
    """A live job with a folder for its records and one for the times of its clock."""
    os.makedirs(f"{scratch}/in")
    os.makedirs(f"{scratch}/clock")
    inbox = stream_folder(spark, f"{scratch}/in", spark.createDataFrame([], SCHEMA).schema, recursiveFileLookup="true")
    clock = stream_folder(spark, f"{scratch}/clock", "clock timestamp", recursiveFileLookup="true")
    return start_live_stats(inbox, f"{scratch}/job", view="live_delays", every="0 seconds", **({"clock": clock} if options.pop("ticks", True) else {}), **options)


def brought(spark, scratch, live, number, rows, now=None):
    """Windows' latest times and flights after a delivery and, if given, the clock's time after it."""
    if rows:
        keyed = [(10 * number + i, topic, 0, value, t) for i, (topic, value, t) in enumerate(rows)]
        spark.createDataFrame(keyed, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{number}")
        live.queries[0].processAllAvailable()
    if now:
        spark.createDataFrame([(now,)], "clock timestamp").coalesce(1).write.parquet(f"{scratch}/clock/{number}")
        live.queries[0].processAllAvailable()
    return {(f"{r['timestamp']:%H:%M}", r["num_flights"]) for r in read_stats(spark, f"{scratch}/job/stats_table").collect()}


def test_windows_close_while_a_topic_is_silent(spark, scratch):
    live = started(spark, scratch, quiet="10 minutes")
    assert brought(spark, scratch, live, 0, [dep(at(6, 1), 10)], at(6, 5)) == set()
    assert brought(spark, scratch, live, 1, [dep(at(6, 16), 5)], at(6, 17)) == set()  # watermark 06:07
    assert brought(spark, scratch, live, 2, [], at(6, 18)) == {("06:01", 1)}  # 06:08, past the window until 06:07:30
    # The arrivals come back with what they missed: less than the quiet time ago, nothing is lost.
    rows = brought(spark, scratch, live, 3, [arr(at(6, 9), 0), arr(at(6, 17), 0), dep(at(6, 31), 0), arr(at(6, 31), 0)], at(6, 32))
    assert rows == {("06:01", 1), ("06:09", 2), ("06:17", 3), ("06:17", 2)}
    assert live.stop().rows_dropped_as_late == 0


def test_open_windows_are_read_from_the_running_job(spark, scratch):
    live = started(spark, scratch)

    def held_back(report):
        rows = open_windows(spark, f"{scratch}/job/checkpoints/stats", report.newest).collect()
        return sorted((f"{r['window_end']:%H:%M:%S}", r["departed"], r["arrived"], r["dep_delay"], r["arr_delay"], r["waiting_for"]) for r in rows)

    brought(spark, scratch, live, 0, [dep(at(6, 1), 10), dep(at(6, 8), 20)])
    assert held_back(live.report()) == [("06:07:30", 1, 0, 10.0, None, "arrived"), ("06:15:00", 2, 0, 15.0, None, "both"), ("06:22:30", 1, 0, 20.0, None, "both")]
    published = brought(spark, scratch, live, 1, [arr(at(6, 16), 4)])
    assert published == {("06:01", 1)} and live.queries[0].isActive
    assert [row[0::5] for row in held_back(live.report())] == [("06:15:00", "departed"), ("06:22:30", "both"), ("06:30:00", "both")]
    live.stop()


def test_wall_clock_closes_windows_of_a_silent_topic(spark, scratch):
    live = started(spark, scratch, ticks=False, interval=15, speedup=300, quiet="1 second")
    now = dt.datetime.now(dt.timezone.utc)
    brought_now = [("departed", departure("DEN", f"{now:%Y-%m-%d %H:%M:%S}", "1", *PLACE).encode(), now)]
    spark.createDataFrame([(1, *brought_now[0][:1], 0, *brought_now[0][1:])], SCHEMA).write.parquet(f"{scratch}/in/0")
    until = time.time() + 90
    while not (found := read_stats(spark, f"{scratch}/job/stats_table").count()) and time.time() < until:
        time.sleep(0.5)
    live.stop()
    assert found


def test_jobs_of_one_session_count_for_themselves(spark, scratch):
    jobs = [started(spark, f"{scratch}/{n}") for n in range(2)]
    rows = [("departed", None, at(6, 0))] * 3
    spark.createDataFrame([(i, t, 0, v, w) for i, (t, v, w) in enumerate(rows)], SCHEMA).write.parquet(f"{scratch}/0/in/0")
    for job in jobs:
        for query in job.queries:
            query.processAllAvailable()
    assert [job.stop().num_flight_record_errors for job in jobs] == [3, 0]


def test_failure_of_either_query_ends_the_job(spark, scratch):
    live = started(spark, scratch)
    with open(f"{scratch}/in/broken.parquet", "w") as f:
        f.write("not a table")
    live.queries[0].stop()  # leaves only the query for rejected records to fail
    with pytest.raises(StreamingQueryException):
        live.wait()
    assert not any(q.isActive for q in live.queries)


def test_a_long_run_keeps_no_folder_for_each_batch(spark, scratch):
    live = started(spark, scratch)
    for number in range(4):
        brought(spark, scratch, live, number, [dep(at(6 + number, 0), 1), arr(at(6 + number, 0), 1)])
    live.stop()
    assert len([n for n in os.listdir(f"{scratch}/job/stats_table/_batches") if not n.startswith(".")]) == 1
    assert read_stats(spark, f"{scratch}/job/stats_table").count() == 6


def test_unusable_sizes_are_rejected_before_anything_is_written(spark, scratch):
    os.mkdir(f"{scratch}/in")
    inbox = stream_folder(spark, f"{scratch}/in", spark.createDataFrame([], SCHEMA).schema)
    for interval, speedup in ((15, 0), (15, 1000)):
        with pytest.raises(ValueError):
            start_live_stats(inbox, f"{scratch}/job", interval, speedup)
    assert os.listdir(scratch) == ["in"]


def corrections(spark, deliveries):
    parts = [as_messages(records(spark, n), F.lit(d).alias("delivery")) for n, d in enumerate(deliveries)]
    messages = reduce(lambda a, b: a.unionByName(b), parts)
    flights = parse.usable(parse.message_records(messages, keep=("message_id", "publish_time", "delivery"))).dropDuplicates()
    return late_corrections(flights, 900, 450).collect()


def test_repair_corrects_only_windows_that_lost_records(spark):
    (row,) = corrections(spark, [0, 1, 2, 3])
    assert f"{row['window_end']:%H:%M:%S}" == "06:07:30"
    assert (row["written_dep_delay"], row["written_arr_delay"], row["written_num_flights"]) == (10.0, -4.0, 2)
    assert (row["dep_delay"], row["arr_delay"], row["num_flights"]) == (10.0, 2.0, 3)
    assert f"{row['timestamp']:%H:%M:%S}" == "06:05:00"
    assert corrections(spark, [0, 1, 0, 3]) == []
