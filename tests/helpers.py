"""Builders of small flight records and tables for tests."""

import datetime as dt
import os

from pyspark.sql import SparkSession

EVENTS_SCHEMA = "event_id bigint, event string, notify_time timestamp, event_data string"
MESSAGES_SCHEMA = (
    "message_id bigint, topic string, data binary, publish_time timestamp, attributes map<string,string>"
)
STATS_SCHEMA = (
    "airport string, latitude double, longitude double, timestamp timestamp, "
    "dep_delay double, arr_delay double, num_flights bigint"
)


def departure(airport, time, delay, lat, lon, n_fields=29, extra=()):
    fields = [""] * n_fields
    for pos, value in ((9, airport), (15, time), (16, delay), (28, lat), (29, lon)):
        if pos <= n_fields:
            fields[pos - 1] = value
    return ",".join(list(fields) + list(extra))


def arrival(airport, time, delay, lat, lon, n_fields=32, extra=()):
    fields = [""] * n_fields
    for pos, value in ((13, airport), (22, time), (23, delay), (31, lat), (32, lon)):
        if pos <= n_fields:
            fields[pos - 1] = value
    return ",".join(list(fields) + list(extra))


def write_table(spark: SparkSession, folder: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, f"{name}.parquet")
    )


def messages_from(records, start_id=1):
    """(topic, payload text or bytes, publish_time) -> message rows."""
    out = []
    for i, (topic, payload, when) in enumerate(records):
        data = payload if isinstance(payload, bytes) else payload.encode("utf-8")
        out.append((start_id + i, topic, bytearray(data), when, {"EventTimeStamp": when.strftime("%Y-%m-%dT%H:%M:%S-00:00")}))
    return out


def at(h, m, s=0):
    return dt.datetime(2015, 1, 1, h, m, s, tzinfo=dt.timezone.utc)
