"""Reference SQL (DuckDB dialect) for the corrections in ``repair``."""

from tarmac.plans.delay_stats_sql import records_sql, windows_sql

_RECORDS = records_sql(
    """(SELECT * EXCLUDE (ok), ok AS utf8_ok, CASE WHEN ok THEN coalesce(decode(value), '') ELSE '' END AS text
        FROM (SELECT DISTINCT ON (topic, "partition", "offset") topic, value, "timestamp" AS publish_time,
                date_trunc('hour', received_time) AS delivery, value IS NULL OR try(decode(value)) IS NOT NULL AS ok
              FROM broker_records WHERE topic IN ('departed', 'arrived')))""",
    "topic",
    "text",
    "publish_time, delivery",
)
_REACHED = """SELECT CASE WHEN max(departed) IS NOT NULL AND max(arrived) IS NOT NULL
                          THEN least(max(departed), max(arrived)) END FROM newest"""


def windowed_records_sql(before: str, last: str) -> str:
    """Every usable record in each of its 15 s windows (by 7 s), whether it came too late for it (``late``) and whether
    the window is closed in the end. ``before`` and ``last`` are queries: the watermark before delivery n.delivery, and after all.
    """
    return f"""
WITH records AS MATERIALIZED (SELECT * FROM ({_RECORDS}) WHERE reason IS NULL),
newest AS (
  SELECT delivery, max(publish_time) FILTER (event_type = 'departed') AS departed,
    max(publish_time) FILTER (event_type = 'arrived') AS arrived
  FROM records GROUP BY delivery
),
reached AS (SELECT n.delivery, ({before}) AS before FROM newest AS n)
SELECT *, coalesce(window_end <= before, false) AS late, coalesce(window_end <= ({last}), false) AS closed
FROM ({windows_sql("records", "publish_time", 15, 7)}) JOIN reached USING (delivery)
"""


WINDOWED_RECORDS = windowed_records_sql(f"{_REACHED} WHERE newest.delivery < n.delivery", _REACHED)
CLOSED_WINDOW_RECORDS = f"SELECT * FROM ({WINDOWED_RECORDS}) WHERE closed"


def _mean(event_type: str, rows: str) -> str:
    mean = f"avg(delay) FILTER (event_type = '{event_type}' AND {rows})"
    return f"CASE WHEN NOT isnan({mean}) AND {mean} > -998 THEN {mean} END"


REPAIR_LATE_DELAY_STATS = f"""
SELECT window_start, window_end, airport, latitude, longitude,
  {_mean("departed", "NOT late")} AS written_dep_delay, {_mean("arrived", "NOT late")} AS written_arr_delay,
  nullif(count(*) FILTER (NOT late), 0) AS written_num_flights,
  max(event_ts) AS timestamp,
  {_mean("departed", "true")} AS dep_delay, {_mean("arrived", "true")} AS arr_delay, count(*) AS num_flights
FROM ({CLOSED_WINDOW_RECORDS})
GROUP BY window_start, window_end, airport, latitude, longitude
HAVING bool_or(late)
"""

# Closed windows with all of their records, and whether some came too late.
WINDOW_STATS_WITH_LATE = f"""
SELECT window_start, window_end, airport, latitude, longitude, max(event_ts) AS timestamp,
  {_mean("departed", "true")} AS dep_delay, {_mean("arrived", "true")} AS arr_delay, count(*) AS num_flights, bool_or(late) AS repaired
FROM ({CLOSED_WINDOW_RECORDS})
GROUP BY window_start, window_end, airport, latitude, longitude
"""

# Windows that no watermark has closed, and the topic that holds them open.
OPEN_DELAY_WINDOWS = f"""
SELECT window_start, window_end, airport, latitude, longitude,
  count(*) FILTER (event_type = 'departed') AS departed, count(*) FILTER (event_type = 'arrived') AS arrived,
  {_mean("departed", "true")} AS dep_delay, {_mean("arrived", "true")} AS arr_delay,
  CASE WHEN coalesce(any_value(newest_departed) >= window_end, false) THEN 'arrived'
       WHEN coalesce(any_value(newest_arrived) >= window_end, false) THEN 'departed' ELSE 'both' END AS waiting_for
FROM (SELECT * FROM ({WINDOWED_RECORDS}) WHERE NOT closed), (
  SELECT max(publish_time) FILTER (event_type = 'departed') AS newest_departed,
    max(publish_time) FILTER (event_type = 'arrived') AS newest_arrived
  FROM ({_RECORDS}) WHERE reason IS NULL)
GROUP BY window_start, window_end, airport, latitude, longitude
"""
