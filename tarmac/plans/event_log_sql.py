"""Reference SQL (DuckDB dialect) for the event-log jobs in ``event_log``."""

from tarmac.plans.delay_stats_sql import records_sql

SCAN_EVENT_LOG = "SELECT event_id, event, notify_time, event_data FROM flight_events"

FILTER_TIME_RANGE = """
SELECT event_id, event, notify_time, event_data FROM flight_events
WHERE notify_time >= TIMESTAMPTZ '2025-04-05 00:00:00+00' AND notify_time < TIMESTAMPTZ '2025-04-12 00:00:00+00'
"""


def jitter_sql(seconds: str, source: str = "flight_events") -> str:
    """``seconds`` is an expression of ``u``, the row's hash in [0, 1)."""
    return f"""
    SELECT *, CAST(round({seconds}) AS BIGINT) AS jitter_seconds
    FROM (SELECT *, CAST('0x' || substr(md5('42:' || CAST(event_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 AS u
          FROM {source})
    """


UNIFORM = "90.5 + 30 * u"
EXPONENTIAL = "90.5 - 30 * ln(0.01 + 0.99 * u)"

JITTER_UNIFORM = f"""
SELECT event_id, event, notify_time, jitter_seconds, notify_time + to_seconds(jitter_seconds) AS jittered_time
FROM ({jitter_sql(UNIFORM)})
"""
JITTER_EXPONENTIAL = f"""
SELECT event_id, event, notify_time, jitter_seconds, notify_time + to_seconds(jitter_seconds) AS jittered_time
FROM ({jitter_sql(EXPONENTIAL)})
"""

REPLAY_RANGE = """
notify_time >= TIMESTAMPTZ '2025-04-01 06:00:00+00' AND notify_time < TIMESTAMPTZ '2025-04-15 00:00:00+00'
"""

REPLAY_QUERY_SLICE = f"""
SELECT event_id, event, notify_time + to_seconds(jitter_seconds) AS notify_time, event_data
FROM ({jitter_sql(UNIFORM, f"(SELECT * FROM flight_events WHERE {REPLAY_RANGE})")})
ORDER BY notify_time, event_id
"""


def messages_sql(source: str, time_col: str) -> str:
    return f"""
    SELECT event_id, event AS topic, encode(event_data) AS data, {time_col} AS publish_time,
      MAP {{'EventTimeStamp': strftime({time_col}, '%Y-%m-%dT%H:%M:%S-00:00')}} AS attributes
    FROM {source}
    WHERE event IN ('departed', 'arrived', 'wheelsoff') AND {time_col} IS NOT NULL
    """


REPLAY_EVENT_LOG = messages_sql(f"(SELECT * FROM flight_events WHERE {REPLAY_RANGE})", "notify_time")
PUBLISH_ORDERED_REPLAY = f"""
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY publish_time, event_id) - 1 AS "offset",
  event_id, data, publish_time, attributes,
  epoch_us(publish_time - TIMESTAMPTZ '2025-04-01 06:00:00+00') / 1000000 / 60 AS due_seconds
FROM ({REPLAY_EVENT_LOG})
"""
STREAM_REPLAY_TO_TOPICS = messages_sql("flight_events", "notify_time")

_ALL_LOG_RECORDS = records_sql(
    "(SELECT *, true AS utf8_ok FROM flight_events)", "event", "event_data", "event_id, event, notify_time"
)

VALIDATE_EVENT_LOG = f"""
SELECT event_id, event, reason FROM (
  SELECT event_id, event,
    CASE WHEN event IS NULL OR event NOT IN ('departed', 'arrived', 'wheelsoff') THEN 'unknown_event'
         WHEN notify_time IS NULL THEN 'null_notify_time'
         WHEN event IN ('departed', 'arrived') THEN reason END AS reason
  FROM ({_ALL_LOG_RECORDS})
)
WHERE reason IS NOT NULL
"""

LOAD_EVENT_LOG_CSV = """
SELECT event_id, event, notify_time, event_data, CAST(notify_time AS DATE) AS notify_date FROM flight_events
"""
