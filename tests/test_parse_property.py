"""The record parser against a plain-Python reading of the same rules, on random
payloads that mix valid fields with every kind of defect."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.operators import parse
from tests.helpers import MESSAGES_SCHEMA, at, messages_from

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected(topic: str, data: bytes):
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    fields = text.split(",")
    pos = (13, 22, 23, 31, 32) if topic == "arrived" else (9, 15, 16, 28, 29)
    if len(fields) < max(pos):
        return "too_few_fields", None
    airport, time, delay, lat, lon = (fields[p - 1] for p in pos)
    d = delay.strip(" ")
    if not (DECIMAL.fullmatch(d) or re.fullmatch(r"nan", d, re.IGNORECASE)):
        return "bad_delay", None
    if not (DECIMAL.fullmatch(lat.strip(" ")) and DECIMAL.fullmatch(lon.strip(" "))):
        return "bad_coordinate", None
    stamp = None
    if time.strip(" ") != "":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", time):
            return "bad_timestamp", None
        try:
            stamp = dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "bad_timestamp", None
    return None, (airport, lat, lon, float(d), stamp)


delays = st.sampled_from(["-3.00", "48.7", " 12.00 ", "", "NA", "nan", "NaN", "abc", "+.5", "7.", "1e3", "--1"])
coords = st.sampled_from(["48.7", "48.700", "-105.76", "N/A", "", " 40 ", "1.2.3"])
times = st.sampled_from(
    ["2025-04-01 06:00:00", "2025-04-01 24:10:00", "TBD", "", " ", "2025-4-1 6:00:00", "2025-02-30 10:00:00"]
)
codes = st.sampled_from(["DEN", "ORD", ' XG"', ""])


@st.composite
def payload(draw):
    topic = draw(st.sampled_from(["departed", "arrived"]))
    n = draw(st.sampled_from([0, 1, 28, 29, 31, 32, 34]))
    fields = [""] * n
    pos = (13, 22, 23, 31, 32) if topic == "arrived" else (9, 15, 16, 28, 29)
    for p, strat in zip(pos, (codes, times, delays, coords, coords)):
        if p <= n:
            fields[p - 1] = draw(strat)
    data = ",".join(fields).encode("utf-8")
    if draw(st.booleans()) and draw(st.integers(0, 9)) == 0:
        data = b"\xff" + data
    return topic, data


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload(), min_size=1, max_size=60))
def test_parser_agrees_with_python_rules(spark, batch):
    rows = messages_from([(t, d, at(6, 0)) for t, d in batch])
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    got = parse.message_records(messages).orderBy("message_id").collect()
    assert len(got) == len(batch)
    for r, (topic, data) in zip(got, batch):
        reason, values = expected(topic, data)
        assert r["reason"] == reason, (topic, data)
        if values is not None:
            airport, lat, lon, delay, stamp = values
            assert (r["airport"], r["latitude"], r["longitude"]) == (airport, lat, lon)
            assert (r["delay"] == delay) or (delay != delay and r["delay"] != r["delay"])
            assert r["event_ts"] == stamp
