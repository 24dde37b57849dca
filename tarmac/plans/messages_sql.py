"""Reference SQL (DuckDB dialect) for the message jobs in ``messages``."""

from tarmac.plans.delay_stats_sql import LOG_RECORDS, records_sql

MESSAGE_RECORDS = records_sql(
    """(SELECT * EXCLUDE (ok), ok AS utf8_ok, CASE WHEN ok THEN decode(data) ELSE '' END AS text
        FROM (SELECT *, try(decode(data)) IS NOT NULL AS ok
              FROM flight_messages WHERE topic IN ('departed', 'arrived')))""",
    "topic",
    "text",
    "message_id, topic, publish_time",
)

PARSE_FLIGHT_EVENTS = f"""
SELECT message_id, event_type, airport, latitude, longitude, delay, event_ts, publish_time
FROM ({MESSAGE_RECORDS}) WHERE reason IS NULL
"""

QUARANTINE_FLIGHT_MESSAGES = f"""
SELECT message_id, topic, publish_time, reason FROM ({MESSAGE_RECORDS}) WHERE reason IS NOT NULL
"""

PARSE_ERROR_COUNT = f"""
SELECT t.topic, count(r.message_id) AS num_flight_record_errors
FROM (VALUES ('departed'), ('arrived')) t(topic)
LEFT JOIN (SELECT * FROM ({MESSAGE_RECORDS}) WHERE reason IN ('bad_utf8', 'too_few_fields')) r
  ON r.topic = t.topic
GROUP BY t.topic
"""

REPEATED_MESSAGE_PAYLOADS = """
SELECT topic, data, count(DISTINCT message_id) AS messages, count(*) AS deliveries,
  min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM flight_messages
GROUP BY topic, data
HAVING count(*) > 1
"""

AIRPORT_COORDINATE_VARIANTS = f"""
SELECT * FROM (
  SELECT airport, latitude, longitude, count(*) AS rows
  FROM ({LOG_RECORDS}) WHERE reason IS NULL
  GROUP BY airport, latitude, longitude
)
QUALIFY count(*) OVER (PARTITION BY airport) > 1
"""
