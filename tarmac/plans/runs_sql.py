"""Reference SQL (DuckDB dialect) for the per-run jobs in ``runs``."""

from tarmac.plans.delay_stats_sql import DECIMAL, LOG_RECORDS, stats_sql
from tarmac.plans.event_log_sql import EXPONENTIAL, UNIFORM


def _number(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{DECIMAL}') THEN CAST(trim({col}) AS DOUBLE) END"


def _bound(col: str) -> str:
    return f"""timezone('UTC', CASE
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d')
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}( UTC)?')
        THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%d %H:%M:%S') END)"""


WINDOW_SIZES_FROM_OPTIONS = f"""
SELECT run_id,
  CASE WHEN ok THEN CAST(trunc(w) AS BIGINT) END AS window_seconds,
  CASE WHEN ok THEN CAST(trunc(w) AS BIGINT) // 2 END AS slide_seconds,
  ok AS valid
FROM (
  SELECT *, coalesce(s > 0 AND w >= 2, false) AS ok
  FROM (SELECT *, CASE WHEN s > 0 THEN 60 * (i / s) END AS w
        FROM (SELECT run_id, jitter, start_time, end_time,
                     {_number('averaging_interval')} AS i, {_number('speedup_factor')} AS s
              FROM run_options))
)
"""

RUN_RANGES = f"""
SELECT run_id, {_bound('start_time')} AS range_start, {_bound('end_time')} AS range_end FROM run_options
"""

REPLAY_PLAN_COUNTS = f"""
WITH r AS ({RUN_RANGES}),
c AS (
  SELECT r.run_id,
    count(*) FILTER (WHERE e.event = 'departed') AS departed,
    count(*) FILTER (WHERE e.event = 'arrived') AS arrived,
    count(*) FILTER (WHERE e.event = 'wheelsoff') AS wheelsoff,
    count(*) FILTER (WHERE e.event NOT IN ('departed', 'arrived', 'wheelsoff')) AS unknown
  FROM r JOIN flight_events e ON e.notify_time >= r.range_start AND e.notify_time < r.range_end
  GROUP BY r.run_id
)
SELECT r.run_id, r.range_start IS NOT NULL AND r.range_end IS NOT NULL AS valid_range,
  CASE WHEN valid_range THEN coalesce(c.departed, 0) END AS departed,
  CASE WHEN valid_range THEN coalesce(c.arrived, 0) END AS arrived,
  CASE WHEN valid_range THEN coalesce(c.wheelsoff, 0) END AS wheelsoff,
  CASE WHEN valid_range THEN coalesce(c.unknown, 0) END AS unknown
FROM r LEFT JOIN c USING (run_id)
"""

DELAY_STATS_PER_RUN = stats_sql(
    f"""
    SELECT *, timezone('UTC', make_timestamp(ws)) AS window_start,
              timezone('UTC', make_timestamp(ws + size_us)) AS window_end
    FROM (
      SELECT *, (floor(epoch_us(publish_time) / slide_us)::BIGINT - k) * slide_us AS ws
      FROM (
        SELECT rec.*, runs.run_id, runs.window_seconds * 1000000 AS size_us, runs.slide_seconds * 1000000 AS slide_us,
          rec.notify_time + to_seconds(CASE
            WHEN runs.jitter = 'uniform' THEN CAST(round({UNIFORM}) AS BIGINT)
            WHEN runs.jitter = 'exp' THEN CAST(round({EXPONENTIAL}) AS BIGINT)
            ELSE 0 END) AS publish_time,
          CAST(ceil(runs.window_seconds / runs.slide_seconds) AS BIGINT) AS n_windows
        FROM (SELECT *, CAST('0x' || substr(md5('42:' || CAST(event_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 AS u
              FROM ({LOG_RECORDS}) WHERE reason IS NULL) rec
        JOIN (SELECT w.run_id, w.window_seconds, w.slide_seconds, w.jitter, r.range_start, r.range_end
              FROM ({WINDOW_SIZES_FROM_OPTIONS.replace('SELECT run_id,', 'SELECT run_id, jitter,', 1)}) w
              JOIN ({RUN_RANGES}) r USING (run_id)
              WHERE w.valid AND r.range_start IS NOT NULL AND r.range_end IS NOT NULL) runs
          ON rec.notify_time >= runs.range_start AND rec.notify_time < runs.range_end
      ), LATERAL (SELECT unnest(range(0, n_windows)) AS k)
    )
    WHERE ws + size_us > epoch_us(publish_time)
    """,
    group="run_id",
)
