"""Streaming statistics: windows close once, late rows are dropped per window, a
quiet topic holds back output only under per-topic watermarks, and restarts on
one checkpoint neither repeat nor lose rows."""

import os

from pyspark.sql import functions as F

from tarmac.plans import delay_stats
from tarmac.sources.stats_table import STATS_SCHEMA, append_stats, create_latest_view, read_stats
from tarmac.streaming import delay_stats as stream_stats
from tarmac.streaming.latest import stream_latest_per_airport
from tarmac.streaming.runner import SCRATCH_CHECKPOINT, scratch_checkpoints, stream_folder
from tarmac.tables import table_path
from tests.conftest import rows_of, tables_dir
from tests.helpers import MESSAGES_SCHEMA, arrival, at, departure, messages_from



def dep(t, d):
    return ("departed", departure("DEN", f"2015-01-01 {t.strftime('%H:%M:%S')}", str(d), "39.86", "-104.67"), t)


def arr(t, d):
    return ("arrived", arrival("DEN", f"2015-01-01 {t.strftime('%H:%M:%S')}", str(d), "39.86", "-104.67"), t)


class StreamHarness:
    """One message folder, one stats table and one checkpoint; each step adds a
    file of messages and makes one catch-up run."""

    def __init__(self, spark, folder, watermark, build=None):
        self.spark, self.folder, self.watermark = spark, folder, watermark
        self.build = build or (lambda messages: stream_stats.message_stats_stream(messages, watermark))
        self.next_id = 1
        self.step = 0

    def run(self, records):
        if records:
            rows = messages_from(records, start_id=self.next_id)
            self.next_id += len(rows)
            self.spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(1).write.parquet(
                f"{self.folder}/in/step={self.step:03d}"
            )
        self.step += 1
        schema = self.spark.createDataFrame([], MESSAGES_SCHEMA).schema
        messages = stream_folder(self.spark, f"{self.folder}/in", schema, recursiveFileLookup="true")
        stats, bad = self.build(messages)
        report = stream_stats.run_stats_stream(
            stats, bad, f"{self.folder}/table", f"{self.folder}/rejected", f"{self.folder}/checkpoints"
        )
        got = {
            (r["timestamp"].strftime("%H:%M:%S"), r["dep_delay"], r["arr_delay"], r["num_flights"])
            for r in read_stats(self.spark, f"{self.folder}/table").collect()
        }
        return got, report


def test_closing_lateness_and_restart_shared_watermark(spark, scratch):
    h = StreamHarness(spark, scratch, stream_stats.SHARED)
    got, _ = h.run([dep(at(6, 1), 10), arr(at(6, 5), -4)])
    assert got == set()
    got, _ = h.run([dep(at(6, 8), 20)])
    assert got == {("06:05:00", 10.0, -4.0, 2)}
    got, report = h.run([arr(at(6, 2), 8)])
    assert got == {("06:05:00", 10.0, -4.0, 2)}
    assert report.rows_dropped_as_late == 1
    got, _ = h.run([dep(at(7, 0), 0)])
    assert got == {
        ("06:05:00", 10.0, -4.0, 2),
        ("06:08:00", 15.0, 2.0, 4),
        ("06:08:00", 20.0, None, 1),
    }
    again, report = h.run([])
    assert again == got and report.rows_dropped_as_late == 0


def test_quiet_topic_holds_back_per_topic_watermark(spark, scratch):
    h = StreamHarness(spark, scratch, stream_stats.PER_TOPIC)
    got, _ = h.run([dep(at(6, 1), 10), arr(at(6, 5), -4), dep(at(6, 8), 20), dep(at(7, 0), 0)])
    assert got == set()
    got, _ = h.run([arr(at(7, 0), 0), dep(at(7, 0), 0)])
    assert got == {
        ("06:05:00", 10.0, -4.0, 2),
        ("06:08:00", 15.0, -4.0, 3),
        ("06:08:00", 20.0, None, 1),
    }


def sent(record, publish_time):
    """The same flight record published at another time."""
    topic, payload, _ = record
    return (topic, payload, publish_time)


def test_event_time_windows_keep_jittered_and_drop_very_late(spark, scratch):
    """Windows follow the flight time; a message up to 229 s behind the newest flight
    time still counts, one 10 minutes late is dropped from its closed window only."""
    h = StreamHarness(spark, scratch, None, build=stream_stats.event_time_stats_stream)
    got, _ = h.run([sent(dep(at(6, 1), 10), at(6, 4, 20)), sent(arr(at(6, 5), -4), at(6, 5, 1))])
    assert got == set()
    got, report = h.run([sent(dep(at(6, 12), 20), at(6, 12, 1)), sent(arr(at(6, 7), 6), at(6, 10, 49))])
    assert got == {("06:07:00", 10.0, 1.0, 3)}
    assert report.rows_dropped_as_late == 0
    got, report = h.run([sent(dep(at(6, 3), 50), at(6, 13)), sent(dep(at(6, 30), 0), at(6, 30, 2))])
    assert report.rows_dropped_as_late == 1
    assert got == {
        ("06:07:00", 10.0, 1.0, 3),
        ("06:12:00", 80 / 3, 1.0, 5),
        ("06:12:00", 20.0, None, 1),
    }


def test_flight_dated_far_ahead_is_set_aside(spark, scratch):
    h = StreamHarness(spark, scratch, None, build=stream_stats.event_time_stats_stream)
    wrong = departure("DEN", "2099-01-01 06:00:00", "1", "39.86", "-104.67")  # made-up impossible date
    h.run([dep(at(6, 1), 10), arr(at(6, 5), -4), ("departed", wrong, at(6, 5))])
    h.run([dep(at(6, 6), 20)])
    got, report = h.run([dep(at(6, 30), 0)])
    assert ("06:06:00", 15.0, -4.0, 3) in got
    assert report.rows_dropped_as_late == 0
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/rejected").collect()] == [stream_stats.TIME_AHEAD]


def test_successive_runs_equal_one_run(spark, scratch):
    """Splitting the topic backlog by publish time into runs on one checkpoint gives
    the same final table as one run."""
    source = spark.read.parquet(table_path(tables_dir("sf0.001"), "flight_messages"))
    cut = source.select(F.percentile_approx("publish_time", 0.5)).first()[0]
    schema = source.schema
    source.where(F.col("publish_time") < cut).write.parquet(f"{scratch}/split/in/a")
    source.write.parquet(f"{scratch}/whole/in/a")

    def run(folder):
        messages = stream_folder(spark, f"{folder}/in", schema, recursiveFileLookup="true")
        stats, bad = stream_stats.message_stats_stream(messages, stream_stats.PER_TOPIC)
        stream_stats.run_stats_stream(stats, bad, f"{folder}/table", f"{folder}/rejected", f"{folder}/ck")

    run(f"{scratch}/split")
    source.where(F.col("publish_time") >= cut).write.parquet(f"{scratch}/split/in/b")
    run(f"{scratch}/split")
    run(f"{scratch}/whole")
    split_rows = rows_of(read_stats(spark, f"{scratch}/split/table").collect())
    one_rows = rows_of(read_stats(spark, f"{scratch}/whole/table").collect())
    assert split_rows == one_rows and len(one_rows) > 0


def test_stream_equals_batch_on_closed_windows(spark):
    folder = tables_dir("sf0.001")
    streamed = rows_of(stream_stats.stream_airport_delays_shared_watermark(spark, folder).collect())
    batch = delay_stats.airport_delay_stats_from_topics(spark, folder)
    assert set(streamed) <= set(rows_of(batch.drop("window_start", "window_end").collect()))


def test_late_rows_are_those_that_the_stream_drops(spark, scratch):
    """One delivery per run. The arrival at 06:02 in the third delivery misses the window
    ending 06:07:30 (watermark 06:08) and still counts in the next one; in the last
    delivery (watermark 06:20) such an arrival misses both."""
    from tarmac.streaming.late_drop import late_rows, summarize_late_drops

    deliveries = [
        [dep(at(6, 1), 10), arr(at(6, 5), -4)],
        [dep(at(6, 8), 20), arr(at(6, 9), 1)],
        [arr(at(6, 2), 8)],
        [dep(at(6, 20), 0), arr(at(6, 20), 0)],
        [arr(at(6, 2), 9)],
    ]
    stream = StreamHarness(spark, scratch, stream_stats.PER_TOPIC)
    watermarks, reached, dropped = [], None, []
    for step, records in enumerate(deliveries):
        watermarks.append((step, reached))
        _, report = stream.run(records)
        reached = report.watermark
        dropped.append(report.rows_dropped_as_late)
    assert dropped == [0, 0, 1, 0, 2]

    messages = spark.read.parquet(f"{scratch}/in").withColumnRenamed("step", "delivery")
    rows = late_rows(messages, spark.createDataFrame(watermarks, "delivery int, watermark timestamp"))
    found = sorted((r["delivery"], r["message_id"], f"{r['window_end']:%H:%M:%S}", f"{r['watermark']:%H:%M:%S}") for r in rows.collect())
    assert found == [(2, 5, "06:07:30", "06:08:00"), (4, 8, "06:07:30", "06:20:00"), (4, 8, "06:15:00", "06:20:00")]
    (summary,) = summarize_late_drops(rows).collect()
    assert summary["airport"] == "DEN"
    assert (summary["late_messages"], summary["missed_windows"]) == (2, 3)
    assert (summary["min_miss_seconds"], summary["max_miss_seconds"]) == (30, 750)


def test_folder_tables_and_single_files_stream_alike(spark, scratch):
    source = tables_dir("sf0.001")
    for name in ("flight_messages", "delay_stats"):
        spark.read.parquet(table_path(source, name)).repartition(3).write.parquet(table_path(scratch, name))
    for job in (stream_stats.stream_airport_delays_shared_watermark, stream_latest_per_airport):
        one = rows_of(job(spark, source).collect())
        assert one and rows_of(job(spark, scratch).collect()) == one


def test_stream_and_batches_append_to_one_table(spark, scratch):
    """Rows that were there, streamed rows and rows appended later are each found once, also after a restart."""
    table, row = f"{scratch}/table", ("AAA", 1.0, 2.0, at(1, 0), 3.0, None, 1)
    append_stats(spark.createDataFrame([row], STATS_SCHEMA), table)
    h = StreamHarness(spark, scratch, stream_stats.SHARED)
    h.run([dep(at(6, 1), 10), arr(at(6, 5), -4)])
    h.run([dep(at(6, 8), 20)])
    append_stats(spark.createDataFrame([("BBB", *row[1:])], STATS_SCHEMA), table)
    h.run([])
    assert sorted(r["airport"] for r in read_stats(spark, table).collect()) == ["AAA", "BBB", "DEN"]
    assert create_latest_view(spark, table, "latest_of_both").count() == 3
    spark.sql("DROP VIEW latest_of_both")


def test_running_job_can_be_watched_and_stopped(spark, scratch):
    spark.createDataFrame(messages_from([("departed", "too,short", at(6, 0))]), MESSAGES_SCHEMA).write.parquet(f"{scratch}/in")
    messages = stream_folder(spark, f"{scratch}/in", spark.createDataFrame([], MESSAGES_SCHEMA).schema)
    stats, bad = stream_stats.message_stats_stream(messages, stream_stats.SHARED)
    live = stream_stats.start_stats_stream(stats, bad, f"{scratch}/table", f"{scratch}/rejected", f"{scratch}/ck")
    assert all(q.isActive for q in live.queries)
    for q in live.queries:
        q.processAllAvailable()
    assert live.stop().num_flight_record_errors == 1
    assert not any(q.isActive for q in live.queries)


def test_open_windows_are_kept_in_no_more_parts_than_there_are_cores(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        stream_stats.stream_airport_delays(spark, tables_dir("sf0.001"), work_dir=scratch)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(f"{scratch}/checkpoints/stats/state/0") if name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism == 4


def test_a_batch_is_written_by_no_more_tasks_than_there_are_cores(spark, scratch):
    stream_stats.appender(f"{scratch}/table", f"{scratch}/ck")(spark.range(0, 90, 1, 9), 0)
    assert len([name for name in os.listdir(f"{scratch}/table") if name.endswith(".parquet")]) == spark.sparkContext.defaultParallelism == 4
    assert sorted(n for (n,) in spark.read.parquet(f"{scratch}/table").collect()) == list(range(90))


def test_a_scratch_checkpoint_has_one_checksum_a_file(spark, scratch):
    with scratch_checkpoints(spark):
        stream_stats.stream_airport_delays(spark, tables_dir("sf0.001"), work_dir=scratch)
    assert all(spark.conf.get(name, None) is None for name in SCRATCH_CHECKPOINT)
    state = os.listdir(f"{scratch}/checkpoints/stats/state/0/0")
    assert {"1.delta", ".1.delta.crc"} <= set(state) and "1.delta.crc" not in state
