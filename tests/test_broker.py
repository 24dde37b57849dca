"""Landing broker records as topic messages. All records here are made up for the tests."""

from tarmac.sources import broker
from tarmac.sources.broker import land_records
from tests.conftest import utc

SCHEMA = (
    "offset bigint, topic string, partition int, value binary, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)
AT = utc(2025, 4, 20, 8)


def landed(spark, rows, folder):
    found = land_records(spark.createDataFrame(rows, SCHEMA), folder).collect()
    return {(r["topic"], r["partition"], r["offset"]): (bytes(r["data"]), r["attributes"]) for r in found}, len(found)


def test_headers_become_attributes(spark, scratch):
    headers = [("a", b"1"), None, ("b", None), (None, b"x"), ("c", b"\xff"), ("a", b"2"), ("d", b""), ("a", None)]
    rows = [
        (1, "arrived", 0, b"\xff", AT, headers),
        (2, "arrived", 0, b"", AT, None),
        (3, "arrived", 0, b"x", AT, []),
        (4, "arrived", 0, None, AT, headers),
    ]
    found, _ = landed(spark, rows, f"{scratch}/topics")
    assert found == {
        ("arrived", 0, 1): (b"\xff", {"a": "2", "d": ""}),
        ("arrived", 0, 2): (b"", None),
        ("arrived", 0, 3): (b"x", {}),
    }


def test_overlapping_runs_land_each_record_once(spark, scratch):
    rows = [(i, topic, p, b"v%d" % i, AT, None) for i in range(6) for topic in ("arrived", "departed") for p in (0, 1)]
    whole, n = landed(spark, rows + rows[:5], f"{scratch}/whole")
    landed(spark, rows[:14], f"{scratch}/parts")
    parts, m = landed(spark, rows[8:] + rows[8:10], f"{scratch}/parts")
    assert n == m == len(rows)
    assert parts == whole


def test_only_offsets_that_new_records_cover_are_looked_up(spark, scratch):
    """Each partition has a range of its own; row groups outside of them are skipped."""
    rows = [(i + 1000 * p, topic, p, b"v", AT, None) for i in range(50) for topic in ("arrived", "departed") for p in (0, 1)]
    landed(spark, rows, f"{scratch}/topics")
    new = spark.createDataFrame([(40, "arrived", 0, b"v", AT, None), (60, "arrived", 0, b"v", AT, None), (1048, "departed", 1, None, AT, None)], SCHEMA)
    looked_up = spark.read.schema(broker.LANDED_SCHEMA).parquet(f"{scratch}/topics").where(broker._in_ranges_of(new))
    found = {(r["topic"], r["partition"], r["offset"]) for r in looked_up.collect()}
    assert found == {("arrived", 0, i) for i in range(40, 50)} | {("departed", 1, 1048)}
    plan = looked_up._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,40)" in plan.partition("PushedFilters")[2]
    assert land_records(new, f"{scratch}/topics").count() == len(rows) + 1


def test_landing_nothing_changes_nothing(spark, scratch):
    rows = [(i, "arrived", 0, b"v", AT, None) for i in range(5)]
    landed(spark, rows, f"{scratch}/topics")
    assert landed(spark, [], f"{scratch}/topics")[1] == len(rows)
