"""Reference SQL (DuckDB dialect) for the statistics jobs in ``delay_stats``.

Each constant states what its job returns, over the stored tables registered as
views under their table names; tests compare the Spark job with it. The SQL
reads the payload with its own string functions, so a wrong field position or
validity rule in the Spark code shows up as a difference.
"""

DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
NAN = r"(?i)nan"
TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def records_sql(source: str, event: str, payload: str, keep: str) -> str:
    """Flight records with their first failing reason (null when usable)."""
    return f"""
    SELECT {keep}, event_type, n, airport, latitude, longitude,
      CASE WHEN regexp_full_match(trim(delay_text), '{DECIMAL}') OR regexp_full_match(trim(delay_text), '{NAN}')
           THEN CAST(trim(delay_text) AS DOUBLE) END AS delay,
      CASE WHEN regexp_full_match(time_text, '{TIME}')
           THEN timezone('UTC', try_strptime(time_text, '%Y-%m-%d %H:%M:%S')) END AS event_ts,
      CASE
        WHEN NOT utf8_ok THEN 'bad_utf8'
        WHEN n < CASE WHEN event_type = 'arrived' THEN 32 ELSE 29 END THEN 'too_few_fields'
        WHEN NOT (regexp_full_match(trim(delay_text), '{DECIMAL}') OR regexp_full_match(trim(delay_text), '{NAN}')) THEN 'bad_delay'
        WHEN NOT (regexp_full_match(trim(latitude), '{DECIMAL}') AND regexp_full_match(trim(longitude), '{DECIMAL}')) THEN 'bad_coordinate'
        WHEN NOT (trim(time_text) = '' OR (regexp_full_match(time_text, '{TIME}')
                  AND try_strptime(time_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) THEN 'bad_timestamp'
      END AS reason
    FROM (
      SELECT {keep}, event_type, utf8_ok, len(f) AS n,
        CASE WHEN event_type = 'arrived' THEN f[13] ELSE f[9] END AS airport,
        CASE WHEN event_type = 'arrived' THEN f[22] ELSE f[15] END AS time_text,
        CASE WHEN event_type = 'arrived' THEN f[23] ELSE f[16] END AS delay_text,
        CASE WHEN event_type = 'arrived' THEN f[31] ELSE f[28] END AS latitude,
        CASE WHEN event_type = 'arrived' THEN f[32] ELSE f[29] END AS longitude
      FROM (
        SELECT *, {event} AS event_type, string_split({payload}, ',') AS f FROM {source}
      )
    )
    """


LOG_RECORDS = records_sql(
    "(SELECT *, true AS utf8_ok FROM flight_events WHERE event IN ('departed', 'arrived'))",
    "event",
    "event_data",
    "event_id, notify_time",
)

def windows_sql(source: str, clock: str, size: int, slide: int) -> str:
    """Each row once per epoch-aligned window [start, start + size) covering ``clock``."""
    us, sl = size * 1_000_000, slide * 1_000_000
    return f"""
    SELECT *, timezone('UTC', make_timestamp(ws)) AS window_start,
              timezone('UTC', make_timestamp(ws + {us})) AS window_end
    FROM (
      SELECT *, (floor(epoch_us({clock}) / {sl})::BIGINT - k) * {sl} AS ws
      FROM {source}, range(0, {-(-size // slide)}) AS ks(k)
      WHERE {clock} IS NOT NULL
    )
    WHERE ws + {us} > epoch_us({clock})
    """


def stats_sql(windowed: str, group: str = "") -> str:
    lead = f"{group}, " if group else ""
    return f"""
    SELECT {lead}window_start, window_end, airport,
      CAST(trim(latitude) AS DOUBLE) AS latitude, CAST(trim(longitude) AS DOUBLE) AS longitude,
      timestamp,
      CASE WHEN NOT isnan(dep) AND dep > -998 THEN dep END AS dep_delay,
      CASE WHEN NOT isnan(arr) AND arr > -998 THEN arr END AS arr_delay,
      num_flights
    FROM (
      SELECT {lead}window_start, window_end, airport, latitude, longitude,
        avg(CASE WHEN event_type = 'departed' THEN delay END) AS dep,
        avg(CASE WHEN event_type = 'arrived' THEN delay END) AS arr,
        max(event_ts) AS timestamp,
        count(*) AS num_flights
      FROM ({windowed})
      GROUP BY ALL
    )
    """


def _log_stats(size: int, slide: int, clock: str = "notify_time") -> str:
    usable = f"SELECT * FROM ({LOG_RECORDS}) WHERE reason IS NULL"
    return stats_sql(windows_sql(f"({usable})", clock, size, slide))


AIRPORT_DELAY_STATS = _log_stats(900, 450)
AIRPORT_DELAY_STATS_6H = _log_stats(21600, 10800)
AIRPORT_DELAY_STATS_EVENT_TIME = _log_stats(900, 450, "event_ts")

_MESSAGE_RECORDS = records_sql(
    """(SELECT * EXCLUDE (ok), ok AS utf8_ok, CASE WHEN ok THEN decode(data) ELSE '' END AS text
        FROM (SELECT DISTINCT ON (message_id) *, try(decode(data)) IS NOT NULL AS ok
              FROM flight_messages WHERE topic IN ('departed', 'arrived')))""",
    "topic",
    "text",
    "message_id, publish_time",
)
AIRPORT_DELAY_STATS_FROM_TOPICS = stats_sql(
    windows_sql(f"(SELECT * FROM ({_MESSAGE_RECORDS}) WHERE reason IS NULL)", "publish_time", 900, 450)
)

_WINDOWED_LOG = windows_sql(f"(SELECT * FROM ({LOG_RECORDS}) WHERE reason IS NULL)", "notify_time", 900, 450)

SIDE_WINDOW_AGGREGATES = f"""
SELECT event_type, window_start, window_end, airport, latitude, longitude,
  avg(delay) AS mean_delay, max(event_ts) AS last_time, count(*) AS flight_count
FROM ({_WINDOWED_LOG})
GROUP BY ALL
"""

COGROUP_ARR_DEP = f"""
WITH s AS ({SIDE_WINDOW_AGGREGATES}),
a AS (SELECT * FROM s WHERE event_type = 'arrived'),
d AS (SELECT * FROM s WHERE event_type = 'departed')
SELECT coalesce(a.window_start, d.window_start) AS window_start,
  coalesce(a.window_end, d.window_end) AS window_end,
  coalesce(a.airport, d.airport) AS airport,
  coalesce(a.latitude, d.latitude) AS latitude,
  coalesce(a.longitude, d.longitude) AS longitude,
  a.mean_delay AS arr_delay, a.last_time AS arr_timestamp, a.flight_count AS arr_num_flights,
  d.mean_delay AS dep_delay, d.last_time AS dep_timestamp, d.flight_count AS dep_num_flights
FROM a FULL OUTER JOIN d
  ON a.window_start = d.window_start AND a.airport = d.airport
 AND a.latitude = d.latitude AND a.longitude = d.longitude
"""

WINDOW_SLIDING = f"""
SELECT event_id, window_start, window_end
FROM ({windows_sql("flight_events", "notify_time", 245, 122)})
"""


def _closed_windows(stats: str, records: str, clock: str, per_side: bool, delay_seconds: int = 0) -> str:
    """Stats rows whose window ends at or before the watermark: the greatest clock
    value among usable records, taken per side (the smaller wins) or over both,
    less the delay."""
    side_max = f"SELECT event_type, max({clock}) AS m FROM ({records}) WHERE reason IS NULL GROUP BY event_type"
    agg = "min" if per_side else "max"
    mark = f"SELECT {agg}(m) - INTERVAL {delay_seconds} SECOND FROM ({side_max})"
    return f"""
    SELECT airport, latitude, longitude, timestamp, dep_delay, arr_delay, num_flights
    FROM ({stats}) WHERE window_end <= ({mark})
    """


_DISTINCT_MESSAGE_RECORDS = records_sql(
    """(SELECT * EXCLUDE (ok), ok AS utf8_ok, CASE WHEN ok THEN decode(data) ELSE '' END AS text
        FROM (SELECT *, try(decode(data)) IS NOT NULL AS ok
              FROM flight_messages WHERE topic IN ('departed', 'arrived')))""",
    "topic",
    "text",
    "message_id, publish_time",
)
STREAM_AIRPORT_DELAYS = _closed_windows(
    AIRPORT_DELAY_STATS_FROM_TOPICS, _DISTINCT_MESSAGE_RECORDS, "publish_time", per_side=True
)
STREAM_AIRPORT_DELAYS_SHARED_WATERMARK = _closed_windows(
    AIRPORT_DELAY_STATS_FROM_TOPICS, _DISTINCT_MESSAGE_RECORDS, "publish_time", per_side=False
)
STREAM_AIRPORT_DELAYS_FROM_LOG = _closed_windows(
    AIRPORT_DELAY_STATS,
    f"SELECT * FROM ({LOG_RECORDS}) WHERE notify_time IS NOT NULL",
    "notify_time",
    per_side=True,
)

# Windows on the payload's flight time; a watermark 229 s (the largest replay
# jitter) behind the newest flight time over both topics.
AIRPORT_DELAY_STATS_FROM_TOPICS_EVENT_TIME = stats_sql(
    windows_sql(f"(SELECT * FROM ({_MESSAGE_RECORDS}) WHERE reason IS NULL)", "event_ts", 900, 450)
)
STREAM_AIRPORT_DELAYS_EVENT_TIME = _closed_windows(
    AIRPORT_DELAY_STATS_FROM_TOPICS_EVENT_TIME,
    _DISTINCT_MESSAGE_RECORDS,
    "event_ts",
    per_side=False,
    delay_seconds=229,
)
