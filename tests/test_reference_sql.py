"""Every job against its reference SQL (DuckDB), on the smallest tables and on the
odd tables (nulls, repeated rows, repeated keys, malformed payloads)."""

import pytest

from tarmac.plans import (
    delay_stats,
    delay_stats_sql,
    event_log,
    event_log_sql,
    flights,
    flights_sql,
    messages,
    messages_sql,
    punctuality,
    punctuality_sql,
    repair,
    repair_sql,
    runs,
    runs_sql,
    serving,
    serving_sql,
)
from tarmac.streaming import delay_stats as stream_stats
from tarmac.streaming import latest as stream_latest
from tarmac.streaming import replay as stream_replay
from tests.conftest import duck, rows_of, tables_dir

CASES = {
    "airport_delay_stats": (delay_stats.airport_delay_stats, delay_stats_sql.AIRPORT_DELAY_STATS),
    "airport_delay_stats_6h": (delay_stats.airport_delay_stats_6h, delay_stats_sql.AIRPORT_DELAY_STATS_6H),
    "airport_delay_stats_event_time": (
        delay_stats.airport_delay_stats_event_time,
        delay_stats_sql.AIRPORT_DELAY_STATS_EVENT_TIME,
    ),
    "airport_delay_stats_from_topics": (
        delay_stats.airport_delay_stats_from_topics,
        delay_stats_sql.AIRPORT_DELAY_STATS_FROM_TOPICS,
    ),
    "side_window_aggregates": (delay_stats.side_window_aggregates, delay_stats_sql.SIDE_WINDOW_AGGREGATES),
    "cogroup_arr_dep": (delay_stats.cogroup_arr_dep, delay_stats_sql.COGROUP_ARR_DEP),
    "window_sliding": (delay_stats.window_sliding, delay_stats_sql.WINDOW_SLIDING),
    "scan_event_log": (event_log.scan_event_log, event_log_sql.SCAN_EVENT_LOG),
    "filter_time_range": (event_log.filter_time_range, event_log_sql.FILTER_TIME_RANGE),
    "jitter_uniform": (event_log.jitter_uniform, event_log_sql.JITTER_UNIFORM),
    "jitter_exponential": (event_log.jitter_exponential, event_log_sql.JITTER_EXPONENTIAL),
    "replay_query_slice": (event_log.replay_query_slice, event_log_sql.REPLAY_QUERY_SLICE),
    "replay_event_log": (event_log.replay_event_log, event_log_sql.REPLAY_EVENT_LOG),
    "publish_ordered_replay": (event_log.publish_ordered_replay, event_log_sql.PUBLISH_ORDERED_REPLAY),
    "validate_event_log": (event_log.validate_event_log, event_log_sql.VALIDATE_EVENT_LOG),
    "flight_timeline": (flights.flight_timeline, flights_sql.FLIGHT_TIMELINE),
    "build_event_log": (flights.build_event_log, flights_sql.BUILD_EVENT_LOG),
    "window_sizes_from_options": (runs.window_sizes_from_options, runs_sql.WINDOW_SIZES_FROM_OPTIONS),
    "replay_plan_counts": (runs.replay_plan_counts, runs_sql.REPLAY_PLAN_COUNTS),
    "delay_stats_per_run": (runs.delay_stats_per_run, runs_sql.DELAY_STATS_PER_RUN),
    "airport_delay_history": (serving.airport_delay_history, serving_sql.AIRPORT_DELAY_HISTORY),
    "latest_delays_view": (serving.latest_delays_view, serving_sql.LATEST_DELAYS_VIEW),
    "delay_map_metrics": (serving.delay_map_metrics, serving_sql.DELAY_MAP_METRICS),
    "parse_flight_events": (messages.parse_flight_events, messages_sql.PARSE_FLIGHT_EVENTS),
    "quarantine_flight_messages": (
        messages.quarantine_flight_messages,
        messages_sql.QUARANTINE_FLIGHT_MESSAGES,
    ),
    "parse_error_count": (messages.parse_error_count, messages_sql.PARSE_ERROR_COUNT),
    "repeated_message_payloads": (messages.repeated_message_payloads, messages_sql.REPEATED_MESSAGE_PAYLOADS),
    "airport_coordinate_variants": (
        messages.airport_coordinate_variants,
        messages_sql.AIRPORT_COORDINATE_VARIANTS,
    ),
    "airport_punctuality_report": (punctuality.airport_punctuality_report, punctuality_sql.AIRPORT_PUNCTUALITY_REPORT),
    "airport_delays_at_takeoff": (punctuality.airport_delays_at_takeoff, punctuality_sql.AIRPORT_DELAYS_AT_TAKEOFF),
    "repair_late_delay_stats": (repair.repair_late_delay_stats, repair_sql.REPAIR_LATE_DELAY_STATS),
    "stream_airport_delays": (stream_stats.stream_airport_delays, delay_stats_sql.STREAM_AIRPORT_DELAYS),
    "stream_airport_delays_shared_watermark": (
        stream_stats.stream_airport_delays_shared_watermark,
        delay_stats_sql.STREAM_AIRPORT_DELAYS_SHARED_WATERMARK,
    ),
    "stream_airport_delays_from_log": (
        stream_stats.stream_airport_delays_from_log,
        delay_stats_sql.STREAM_AIRPORT_DELAYS_FROM_LOG,
    ),
    "stream_airport_delays_event_time": (
        stream_stats.stream_airport_delays_event_time,
        delay_stats_sql.STREAM_AIRPORT_DELAYS_EVENT_TIME,
    ),
    "stream_latest_per_airport": (stream_latest.stream_latest_per_airport, serving_sql.LATEST_DELAYS_VIEW),
    "stream_replay_to_topics": (stream_replay.stream_replay_to_topics, event_log_sql.STREAM_REPLAY_TO_TOPICS),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, tables):
    job, sql = CASES[name]
    folder = tables_dir(tables)
    got = rows_of(job(spark, folder).collect())
    want = rows_of(duck(folder).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
