"""Reference SQL (DuckDB dialect) for the serving jobs in ``serving``."""

from tarmac.plans.delay_stats_sql import AIRPORT_DELAY_STATS

AIRPORT_DELAY_HISTORY = """
SELECT * FROM delay_stats
WHERE airport = (SELECT airport FROM delay_stats GROUP BY airport ORDER BY count(*) DESC, airport LIMIT 1)
ORDER BY timestamp ASC NULLS FIRST
"""

LATEST_DELAYS_VIEW = """
SELECT airport, arr_delay, dep_delay, timestamp, latitude, longitude, num_flights,
  CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS location
FROM (
  SELECT *, row_number() OVER (PARTITION BY airport ORDER BY
    timestamp DESC NULLS LAST, num_flights DESC NULLS LAST, arr_delay DESC NULLS LAST,
    dep_delay DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
  FROM delay_stats
)
WHERE rn = 1
"""

DELAY_MAP_METRICS = f"""
SELECT location, sum(arr_delay) AS arr_delay, sum(dep_delay) AS dep_delay, sum(num_flights) AS num_flights
FROM ({LATEST_DELAYS_VIEW})
GROUP BY location
"""

BACKFILL_DELAY_STATS = f"""
SELECT * FROM delay_stats
UNION ALL
SELECT airport, latitude, longitude, timestamp, dep_delay, arr_delay, num_flights FROM ({AIRPORT_DELAY_STATS})
"""
