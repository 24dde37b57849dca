"""Hand-built flight records with known statistics: windows, one-sided keys, the
missing-mean sentinel, text keys, ties, and malformed payloads."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import parse, serving
from tarmac.plans import delay_stats
from tests.conftest import rows_of
from tests.helpers import MESSAGES_SCHEMA, arrival, at, departure, messages_from

# Made up for the test: seven flight events, one per kind of case.
GOLDEN = [
    ("departed", departure("DEN", "2015-01-01 06:01:00", "10", "39.86", "-104.67"), at(6, 1)),
    ("arrived", arrival("ORD", "2015-01-01 06:02:00", "30", "41.98", "-87.9"), at(6, 2)),
    ("departed", departure("SFO", "2015-01-01 06:03:00", "-998", "37.62", "-122.37"), at(6, 3)),
    ("arrived", arrival("ORD", "2015-01-01 06:04:00", "50", "41.980", "-87.9"), at(6, 4)),
    ("arrived", arrival("DEN", "2015-01-01 06:05:00", "-4", "39.86", "-104.67"), at(6, 5)),
    ("wheelsoff", departure("DEN", "2015-01-01 06:06:00", "99", "39.86", "-104.67"), at(6, 6)),
    ("departed", departure("DEN", "2015-01-01 06:07:30", "20", "39.86", "-104.67"), at(6, 7, 30)),
]


def golden_stats(spark):
    messages = spark.createDataFrame(messages_from(GOLDEN), MESSAGES_SCHEMA)
    return delay_stats.stats_from_messages(messages).stats


def test_golden_window_stats(spark):
    got = golden_stats(spark).select(
        "window_start", "airport", "latitude", "timestamp", "dep_delay", "arr_delay", "num_flights"
    )

    def T(h, m, s=0):
        return at(h, m, s).replace(tzinfo=None)

    want = [
        (T(5, 52, 30), "DEN", 39.86, T(6, 5), 10.0, -4.0, 2),
        (T(6, 0), "DEN", 39.86, T(6, 7, 30), 15.0, -4.0, 3),
        (T(6, 7, 30), "DEN", 39.86, T(6, 7, 30), 20.0, None, 1),
        (T(5, 52, 30), "ORD", 41.98, T(6, 2), None, 30.0, 1),
        (T(6, 0), "ORD", 41.98, T(6, 2), None, 30.0, 1),
        (T(5, 52, 30), "ORD", 41.98, T(6, 4), None, 50.0, 1),
        (T(6, 0), "ORD", 41.98, T(6, 4), None, 50.0, 1),
        (T(5, 52, 30), "SFO", 37.62, T(6, 3), None, None, 1),
        (T(6, 0), "SFO", 37.62, T(6, 3), None, None, 1),
    ]
    assert rows_of(got.collect()) == rows_of(want)


def test_golden_latest_view(spark):
    stats = golden_stats(spark).drop("window_start", "window_end")
    view = serving.latest_view(stats).select(
        "airport", "arr_delay", "dep_delay", "num_flights", "location"
    )
    assert rows_of(view.collect()) == rows_of(
        [
            ("DEN", -4.0, 15.0, 3, "39.86,-104.67"),
            ("ORD", 50.0, None, 1, "41.98,-87.9"),
            ("SFO", None, None, 1, "37.62,-122.37"),
        ]
    )


def test_fused_aggregate_equals_cogroup_then_finish(spark):
    messages = spark.createDataFrame(messages_from(GOLDEN), MESSAGES_SCHEMA)
    good, _ = delay_stats.usable_messages(messages)
    from tarmac.operators import aggregate
    from tarmac.operators.windows import assign_windows

    windowed = assign_windows(good, "publish_time", 900, 450)
    fused = aggregate.window_stats(windowed)
    joined = aggregate.finish_cogrouped(aggregate.cogroup_sides(windowed))
    assert rows_of(fused.collect()) == rows_of(joined.select(*fused.columns).collect())


# Made up for the test: payloads with each kind of defect.
MALFORMED = [
    ("departed", b"\xff" + departure("DEN", "2015-01-01 06:01:00", "1", "1.0", "2.0").encode(), "bad_utf8"),
    ("departed", b"", "too_few_fields"),
    ("departed", departure("DEN", "2015-01-01 06:01:00", "1", "1.0", "2.0", n_fields=28), "too_few_fields"),
    ("arrived", arrival("DEN", "2015-01-01 06:01:00", "1", "1.0", "2.0", n_fields=31), "too_few_fields"),
    ("departed", departure("DEN", "2015-01-01 06:01:00", "", "1.0", "2.0"), "bad_delay"),
    ("departed", departure("DEN", "2015-01-01 06:01:00", "abc", "1.0", "2.0"), "bad_delay"),
    ("departed", departure("DEN", "2015-01-01 06:01:00", "NA", "1.0", "2.0"), "bad_delay"),
    ("departed", departure("DEN", "2015-01-01 06:01:00", "5", "north", "2.0"), "bad_coordinate"),
    ("arrived", arrival("DEN", "2015-01-01 06:01:00", "5", "1.0", "N/A"), "bad_coordinate"),
    ("departed", departure("DEN", "soon", "5", "1.0", "2.0"), "bad_timestamp"),
    ("departed", departure("DEN", "2015-01-01 24:10:00", "5", "1.0", "2.0"), "bad_timestamp"),
    ("departed", departure("DEN", "", "5", "1.0", "2.0"), None),
    ("departed", departure("DEN", "2015-01-01 06:01:00", "nan", "1.0", "2.0"), None),
    ("departed", departure("DEN", "2015-01-01 06:01:00", " 12.00 ", "1.0", "2.0"), None),
    ("arrived", arrival("DEN", "2015-01-01 06:01:00", "-3.00", "1.0", "2.0", extra=("x", "y")), None),
]


def test_malformed_payload_reasons(spark):
    rows = [(topic, payload, at(6, 1)) for topic, payload, _ in MALFORMED]
    messages = spark.createDataFrame(messages_from(rows), MESSAGES_SCHEMA)
    records = parse.message_records(messages).orderBy("message_id").collect()
    assert [r["reason"] for r in records] == [reason for _, _, reason in MALFORMED]
    blank_time = records[11]
    assert blank_time["event_ts"] is None
    assert records[13]["delay"] == 12.0


def test_a_number_with_a_line_break_is_no_number(spark):
    payload = departure("DEN", "2015-01-01 06:01:00", "5", "1.0", "-104.67\n")  # made-up defect
    (record,) = parse.message_records(spark.createDataFrame(messages_from([("departed", payload, at(6, 1))]), MESSAGES_SCHEMA)).collect()
    assert record["reason"] == "bad_coordinate"


def test_nan_delay_makes_side_mean_null_but_counts(spark):
    rows = [
        ("departed", departure("DEN", "2015-01-01 06:01:00", "nan", "1.0", "2.0"), at(6, 1)),
        ("departed", departure("DEN", "2015-01-01 06:02:00", "10", "1.0", "2.0"), at(6, 2)),
        ("arrived", arrival("DEN", "2015-01-01 06:03:00", "4", "1.0", "2.0"), at(6, 3)),
    ]
    messages = spark.createDataFrame(messages_from(rows), MESSAGES_SCHEMA)
    stats = delay_stats.stats_from_messages(messages).stats.collect()
    assert {(r["dep_delay"], r["arr_delay"], r["num_flights"]) for r in stats} == {(None, 4.0, 3)}


def test_quoted_comma_shifts_fields(spark):
    # Made up for the test: a quoted place name holding a comma at field 8.
    fields = departure("DEN", "2015-01-01 06:01:00", "10", "1.0", "2.0").split(",")
    fields[7] = '"Lakeport, XG"'
    messages = spark.createDataFrame(messages_from([("departed", ",".join(fields), at(6, 1))]), MESSAGES_SCHEMA)
    record = parse.message_records(messages).collect()[0]
    assert record["airport"] == ' XG"'
    assert record["reason"] is None or record["reason"] == "bad_delay"


def test_same_payload_twice_counts_twice_unless_redelivered(spark):
    payload = departure("DEN", "2015-01-01 06:01:00", "10", "1.0", "2.0")
    rows = messages_from([("departed", payload, at(6, 1)), ("departed", payload, at(6, 1))])
    redelivered = rows + [rows[0]]
    stats = delay_stats.stats_from_messages(spark.createDataFrame(redelivered, MESSAGES_SCHEMA)).stats
    assert {r["num_flights"] for r in stats.collect()} == {2}


@pytest.mark.parametrize("column", ["dep_delay", "arr_delay"])
def test_sentinel_applies_to_mean_not_rows(spark, column):
    make = departure if column == "dep_delay" else arrival
    topic = "departed" if column == "dep_delay" else "arrived"
    rows = [
        (topic, make("DEN", "2015-01-01 06:01:00", "-2000", "1.0", "2.0"), at(6, 1)),
        (topic, make("DEN", "2015-01-01 06:02:00", "2000", "1.0", "2.0"), at(6, 2)),
    ]
    stats = delay_stats.stats_from_messages(spark.createDataFrame(messages_from(rows), MESSAGES_SCHEMA)).stats
    assert {r[column] for r in stats.where(F.col("num_flights") == 2).collect()} == {0.0}


def test_fail_mode_raises_on_first_unusable_record(spark):
    rows = [(topic, payload, at(6, 1)) for topic, payload, _ in MALFORMED[:2]]
    messages = spark.createDataFrame(messages_from(rows), MESSAGES_SCHEMA)
    with pytest.raises(Exception, match="unusable flight record"):
        delay_stats.stats_from_messages(messages, on_error="fail").stats.collect()
    good = MALFORMED[-1:]
    messages = spark.createDataFrame(messages_from([(t, p, at(6, 1)) for t, p, _ in good]), MESSAGES_SCHEMA)
    assert delay_stats.stats_from_messages(messages, on_error="fail").stats.count() == 2
