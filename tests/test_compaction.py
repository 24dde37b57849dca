"""Merging the stats table's files: every row counts once before, during and after."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators.serving import history
from tarmac.sources import compaction
from tarmac.sources.compaction import data_files, merge_small_files, replaced_files
from tarmac.sources.stats_table import append_stats, create_latest_view, newest_version, read_stats
from tarmac.tables import read_table
from tests.conftest import rows_of, tables_dir


@pytest.fixture
def source(spark):
    rows = read_table(spark, tables_dir("sf0.01"), "delay_stats")
    return rows.withColumn("part", F.pmod(F.xxhash64("airport", "timestamp"), F.lit(6))).cache()


def append(rows, table, *parts):
    for part in parts:
        append_stats(rows.where(F.col("part") == part).repartition(3), table)


def expected(rows, *parts):
    return rows_of(rows.where(F.col("part").isin(*parts)).drop("part").collect())


def test_rows_count_once_whenever_a_reader_begins(spark, scratch, source, monkeypatch):
    table, during = f"{scratch}/table", []
    append(source, table, 0, 1, 2)
    create_latest_view(spark, table, "latest_of_merged")
    before = read_stats(spark, table)

    def append_meanwhile(session, path):  # asked for once the merge has chosen its files
        append(source, table, 3)
        during.append(rows_of(read_stats(spark, table).collect()))
        return _folder(session, path)

    _folder = compaction._folder
    assert merge_small_files(spark, table, ("latest_of_merged",)) == 9
    monkeypatch.setattr(compaction, "_folder", lambda s, p: append_meanwhile(s, p) if "_merged" in p and not during else _folder(s, p))
    append(source, table, 4)
    assert merge_small_files(spark, table, ("latest_of_merged",)) == 3
    assert during == [expected(source, 0, 1, 2, 3, 4)]
    assert rows_of(before.collect()) == expected(source, 0, 1, 2)
    assert rows_of(read_stats(spark, table).collect()) == expected(source, 0, 1, 2, 3, 4)
    append(source, table, 5)
    assert rows_of(read_stats(spark, table).collect()) == expected(source, *range(6))
    newest = source.groupBy("airport").agg(F.max("timestamp").alias("t"))
    assert spark.table("latest_of_merged").join(newest, "airport").where(F.col("timestamp") == F.col("t")).count() == newest.where("t is not null").count()
    spark.sql("DROP VIEW latest_of_merged")


def test_files_follow_the_data_and_a_second_merge_changes_nothing(spark, scratch, source):
    table = f"{scratch}/table"
    for part in range(6):
        append(source, table, part)
        merge_small_files(spark, table)
    assert merge_small_files(spark, table) == 0
    assert rows_of(read_stats(spark, table).collect()) == expected(source, *range(6))
    assert len(read_stats(spark, table).inputFiles()) - len(data_files(spark, table)) <= 3
    assert replaced_files(spark, table).count() == 0
    assert {r["path"].split("/")[-1] for r in replaced_files(spark, table, hours=0).collect()} == set(data_files(spark, table))


def test_stopped_merge_leaves_the_table_as_it_was(spark, scratch, source, monkeypatch):
    table = f"{scratch}/table"
    append(source, table, 0, 1)
    with monkeypatch.context() as m:
        m.setattr(spark.__class__, "createDataFrame", lambda *_: 1 / 0)  # fails after the merged rows are written
        with pytest.raises(ZeroDivisionError):
            merge_small_files(spark, table)
    assert newest_version(spark, table).number == 0
    assert rows_of(read_stats(spark, table).collect()) == expected(source, 0, 1)
    assert merge_small_files(spark, table) == 6
    assert rows_of(read_stats(spark, table).collect()) == expected(source, 0, 1)


def test_one_airports_history_reads_a_small_part(spark, scratch, source):
    table = f"{scratch}/table"
    append(source, table, *range(6))
    merge_small_files(spark, table, file_bytes=5_000)
    code = source.groupBy("airport").count().orderBy("count").first()["airport"]
    found = history(read_stats(spark, table), code)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = found.select("*")
        assert found._jdf.queryExecution().toRdd().count() == source.where(F.col("airport") == code).count()
        todo, read = [found._jdf.queryExecution().executedPlan()], 0
        while todo:
            node = todo.pop()
            todo += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName().startswith("Scan parquet"):
                read += node.metrics().apply("numOutputRows").value()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert read < source.count() / 4
