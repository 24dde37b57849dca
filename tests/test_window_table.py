"""Corrections of published windows: they replace rows by window and text key, once."""

import pytest
from pyspark.sql import functions as F

from tarmac.session import remove_own_folder
from tarmac.sources.window_table import COLUMNS, apply_repairs, as_window_rows, create_window_table, read_window_stats
from tests.helpers import at

STATS = "window_start timestamp, window_end timestamp, airport string, latitude string, longitude string, timestamp timestamp, dep_delay double, arr_delay double, num_flights bigint"


def stats(spark, *rows):
    """Made-up statistics: hour of the window, latitude, delay and flights."""
    full = [(at(h, 0), at(h, 15), "DEN", lat, None, at(h, 5), delay, None, n) for h, lat, delay, n in rows]
    return spark.createDataFrame(full, STATS)


def held(spark, table):
    return sorted((f"{r['window_start']:%H}", r["latitude"], r["dep_delay"], r["num_flights"], r["repaired"]) for r in read_window_stats(spark, table).collect())


PUBLISHED = [(6, "48.7", 1.0, 1), (6, "48.70", 2.0, 1), (7, "48.7", 3.0, 1), (8, "48.7", 4.0, 1)]
REPAIRS = [(6, "48.7", 9.0, 2), (9, "48.7", 8.0, 1)]
AFTER = [("06", "48.7", 9.0, 2, True), ("06", "48.70", 2.0, 1, False), ("07", "48.7", 3.0, 1, False), ("08", "48.7", 4.0, 1, False), ("09", "48.7", 8.0, 1, True)]


@pytest.fixture
def table(spark, scratch):
    path = f"{scratch}/table"
    create_window_table(spark, path)
    as_window_rows(stats(spark, *PUBLISHED)).write.mode("append").partitionBy("window_hour").parquet(path)
    return path


def test_repairs_replace_or_add_and_leave_other_hours_alone(spark, table):
    files = {f for f in read_window_stats(spark, table).inputFiles() if "06" not in f.split("/")[-2]}
    apply_repairs(table, stats(spark, *REPAIRS), "one")
    assert held(spark, table) == AFTER and read_window_stats(spark, table).columns == COLUMNS
    assert files <= set(read_window_stats(spark, table).inputFiles())
    apply_repairs(table, stats(spark, *REPAIRS), "one")
    apply_repairs(table, stats(spark, *REPAIRS), "the same under another name")
    apply_repairs(table, stats(spark), "nothing")
    assert held(spark, table) == AFTER


def test_a_repair_that_stopped_while_replacing_is_finished(spark, table):
    repairs = stats(spark, *REPAIRS)
    apply_repairs(table, repairs, "one")
    remove_own_folder(spark, f"{table}/window_hour=2015-01-01-06")  # as if it had stopped between taking the old hour away and placing the new one
    assert len(held(spark, table)) == 3
    apply_repairs(table, repairs.where(F.lit(False)), "one")
    assert held(spark, table) == AFTER
