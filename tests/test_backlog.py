"""A backlog in time order: its numbers, and a stream that reads it in slices."""

from pyspark.sql import functions as F

from tarmac.plans.event_log import publish_ordered_replay
from tarmac.sources.backlog import stream_backlog
from tarmac.sources.stats_table import read_stats
from tarmac.streaming import delay_stats as stream_stats
from tests.conftest import rows_of, tables_dir


def backlog(spark, scratch, **options):
    """The replay's messages and the folder of its backlog."""
    rows = publish_ordered_replay(spark, tables_dir("sf0.001"), work_dir=scratch, **options).cache()
    (run,) = spark._jvm.java.io.File(scratch).list()
    return rows, f"{scratch}/{run}/backlog"


def test_backlog_streams_in_slices_without_late_rows(spark, scratch):
    rows, folder = backlog(spark, f"{scratch}")
    assert rows.groupBy("topic").agg((F.max("offset") + 1 == F.count("*")).alias("gapless")).where("gapless").count() == 3
    tables = []
    for name, files in (("slices", 2), ("whole", None)):
        stats, bad = stream_stats.message_stats_stream(stream_backlog(spark, folder, files), stream_stats.PER_TOPIC)
        job = stream_stats.start_stats_stream(stats, bad, f"{scratch}/{name}/table", f"{scratch}/{name}/bad", f"{scratch}/{name}/ck", available_now=True)
        assert job.wait().rows_dropped_as_late == 0
        batches = [p for p in job.queries[0].recentProgress if p.numInputRows]
        assert len(batches) > 1 if files else len(batches) == 1
        tables.append(rows_of(read_stats(spark, f"{scratch}/{name}/table").collect()))
    assert tables[0] == tables[1] and tables[0]


def test_empty_range_gives_no_rows(spark, scratch):
    assert backlog(spark, scratch, start="2030-01-01 00:00:00 UTC", end="2030-01-01 00:00:00 UTC")[0].count() == 0
