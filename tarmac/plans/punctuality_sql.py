"""Reference SQL (DuckDB dialect) for the jobs in ``punctuality``."""

from tarmac.plans.delay_stats_sql import AIRPORT_DELAY_STATS
from tarmac.plans.flights_sql import FLIGHT_TIMELINE


def _measures(side: str) -> str:
    value = f"delay) FILTER (side = '{side}'"
    return f"avg({value}) AS {side}_mean, min({value} AND share >= 0.5) AS {side}_median, min({value} AND share >= 0.9) AS {side}_p90"


_LEVELS = [("airport", "flight_date"), ("airport", "NULL"), ("NULL", "flight_date"), ("NULL", "NULL")]
_RANKED = " UNION ALL ".join(
    f"""SELECT {airport} AS airport, {date} AS flight_date, {level} AS level, side, delay,
          cume_dist() OVER (PARTITION BY {airport}, {date}, side ORDER BY delay) AS share FROM delays"""
    for level, (airport, date) in enumerate(_LEVELS)
)
AIRPORT_PUNCTUALITY_REPORT = f"""
WITH flights AS ({FLIGHT_TIMELINE}), delays AS (
  SELECT * FROM (SELECT origin AS airport, flight_date, 'dep' AS side, dep_delay AS delay FROM flights
                 UNION ALL SELECT destination, flight_date, 'arr', arr_delay FROM flights)
  WHERE delay IS NOT NULL AND NOT isnan(delay)
)
SELECT airport, flight_date, count(*) FILTER (side = 'dep') AS departures, {_measures("dep")},
  count(*) FILTER (side = 'arr') AS arrivals, {_measures("arr")}
FROM ({_RANKED}) GROUP BY level, airport, flight_date
"""

_SHOWN = """
  SELECT t.event_id, s.timestamp, s.dep_delay, s.arr_delay
  FROM flown AS t JOIN stats AS s ON s.airport = t.{role} AND s.window_end <= t.takeoff_time
  QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY s.timestamp DESC NULLS LAST, s.num_flights DESC NULLS LAST,
    s.arr_delay DESC NULLS LAST, s.dep_delay DESC NULLS LAST, s.latitude DESC NULLS LAST, s.longitude DESC NULLS LAST) = 1
"""
AIRPORT_DELAYS_AT_TAKEOFF = f"""
WITH stats AS MATERIALIZED ({AIRPORT_DELAY_STATS}), flown AS (
  SELECT DISTINCT ON (event_id) event_id, notify_time AS takeoff_time, f[9] AS origin, f[13] AS destination
  FROM (SELECT *, string_split(event_data, ',') AS f FROM flight_events WHERE event = 'wheelsoff' AND notify_time IS NOT NULL)
  WHERE len(f) >= 13
), o AS ({_SHOWN.format(role="origin")}), d AS ({_SHOWN.format(role="destination")})
SELECT flown.*, o.timestamp, o.dep_delay, o.arr_delay, d.timestamp, d.dep_delay, d.arr_delay
FROM flown LEFT JOIN o USING (event_id) LEFT JOIN d USING (event_id)
"""
