"""Reference SQL (DuckDB dialect) for the flight jobs in ``flights``."""

from tarmac.plans.delay_stats_sql import TIME, records_sql

USABLE = f"""
SELECT event_id, event_type, event_ts, delay, string_split(event_data, ',') AS f
FROM ({records_sql(
    "(SELECT *, true AS utf8_ok FROM flight_events WHERE event IN ('departed', 'arrived'))",
    "event",
    "event_data",
    "event_id, event_data",
)})
WHERE reason IS NULL
"""


def time_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{TIME}') THEN timezone('UTC', try_strptime({text}, '%Y-%m-%d %H:%M:%S')) END"


FLIGHT_TIMELINE = f"""
WITH rows AS (
  {USABLE}
  UNION ALL
  SELECT event_id, event, {time_sql("f[18]")}, NULL, f
  FROM (SELECT *, string_split(event_data, ',') AS f FROM flight_events WHERE event = 'wheelsoff')
  WHERE {time_sql("f[18]")} IS NOT NULL
), newest AS (
  SELECT f[1] AS flight_date, f[2] AS carrier, f[5] AS flight_number, f[9] AS origin, f[13] AS destination,
    f[14] AS scheduled_departure, event_type, event_ts, delay
  FROM rows
  QUALIFY row_number() OVER (
    PARTITION BY f[1], f[2], f[5], f[9], f[13], f[14], event_type ORDER BY event_id DESC) = 1
)
SELECT *, arr_delay - dep_delay AS delay_change
FROM (
  SELECT flight_date, carrier, flight_number, origin, destination, scheduled_departure,
    CASE WHEN bool_or(event_type = 'arrived') THEN 'arrived'
         WHEN bool_or(event_type = 'wheelsoff') THEN 'wheelsoff' ELSE 'departed' END AS last_event,
    max(event_ts) FILTER (event_type = 'departed') AS departed_time,
    max(event_ts) FILTER (event_type = 'wheelsoff') AS wheelsoff_time,
    max(event_ts) FILTER (event_type = 'arrived') AS arrived_time,
    max(delay) FILTER (event_type = 'departed') AS dep_delay,
    max(delay) FILTER (event_type = 'arrived') AS arr_delay
  FROM newest
  GROUP BY ALL
)
"""

BUILD_EVENT_LOG = f"""
WITH flights AS (SELECT DISTINCT event_id, f[1:32] AS f FROM ({USABLE}) WHERE event_type = 'arrived')
SELECT event_id AS flight_id, 'departed' AS event, {time_sql("f[15]")} AS notify_time,
  array_to_string(f[1:17] || ['', '', ''] || f[21:21] || ['', ''] || f[24:32], ',') AS event_data
FROM flights WHERE {time_sql("f[15]")} IS NOT NULL
UNION ALL
SELECT event_id, 'wheelsoff', {time_sql("f[18]")},
  array_to_string(f[1:18] || ['', ''] || f[21:21] || ['', ''] || f[24:32], ',')
FROM flights WHERE {time_sql("f[18]")} IS NOT NULL
UNION ALL
SELECT event_id, 'arrived', {time_sql("f[22]")}, array_to_string(f, ',')
FROM flights WHERE {time_sql("f[22]")} IS NOT NULL
"""
