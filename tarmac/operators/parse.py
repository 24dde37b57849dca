"""Turn event-log rows or topic messages into typed flight records.

Every departed or arrived row gets the five fields of its event type and a
``reason`` column that is null for a usable record. Callers keep
``reason IS NULL`` rows for statistics and set the others aside, so one parse
serves both outputs and nothing is ever dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import payload as P

RECORD_COLUMNS = ["event_type", "airport", "latitude", "longitude", "delay", "event_ts"]


def _records(
    df: DataFrame,
    event_col: str,
    text: F.Column,
    keep: Sequence[str],
    utf8_ok: F.Column | None,
    event_types: Sequence[str],
) -> DataFrame:
    event_type = F.col(event_col)
    staged = df.select(
        *keep,
        event_type.alias("event_type"),
        P.split_fields(text).alias("_fields"),
        *([utf8_ok.alias("_utf8_ok")] if utf8_ok is not None else []),
    )
    fields = F.col("_fields")
    et = F.col("event_type")
    time_text = P.pick(et, "time", fields)
    records = staged.select(
        *keep,
        "event_type",
        P.pick(et, "airport", fields).alias("airport"),
        P.pick(et, "latitude", fields).alias("latitude"),
        P.pick(et, "longitude", fields).alias("longitude"),
        P.to_delay(P.pick(et, "delay", fields)).alias("delay"),
        P.parse_time(time_text).alias("event_ts"),
        P.record_reason(
            et,
            fields,
            F.size(fields),
            F.col("_utf8_ok") if utf8_ok is not None else None,
        ).alias("reason"),
    )
    return observe_reasons(records, "flight_records_" + "_".join(event_types))


def observe_reasons(records: DataFrame, name: str) -> DataFrame:
    """Count records per reason as the query runs (Spark observed metrics).

    Besides reporting, the observation fixes where the records are built: filters
    on ``reason`` stay above it instead of being pushed into the scan with the
    payload split inlined once per field, so each payload is split once.
    """
    return records.observe(
        name,
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in P.RECORD_REASONS],
    )


def log_records(
    events: DataFrame,
    keep: Sequence[str] = ("event_id", "notify_time"),
    event_types: Sequence[str] = P.STATS_EVENT_TYPES,
) -> DataFrame:
    """Flight records of the event log's departed and arrived rows, with a reason.

    Other event types (``wheelsoff``, unknown ones) are not statistics input and
    are left out here; the log validator reports unknown ones.
    """
    rows = events.where(F.col("event").isin(*event_types))
    return _records(rows, "event", F.col("event_data"), list(keep), None, event_types)


def message_records(
    messages: DataFrame,
    keep: Sequence[str] = ("message_id", "publish_time"),
    event_types: Sequence[str] = P.STATS_EVENT_TYPES,
) -> DataFrame:
    """Flight records of departed and arrived topic messages, with a reason.

    The payload is bytes; a message that is not valid UTF-8 gets ``bad_utf8``.
    """
    rows = messages.where(F.col("topic").isin(*event_types))
    text = F.col("data").cast("string")
    return _records(rows, "topic", text, list(keep), F.is_valid_utf8(text), event_types)


QUARANTINE = "quarantine"
FAIL = "fail"


def usable(records: DataFrame, on_error: str = QUARANTINE) -> DataFrame:
    """Usable records. With ``on_error="fail"`` the first unusable record raises
    (its reason in the message) instead of being left for the quarantine."""
    if on_error == FAIL:
        check = F.assert_true(
            F.col("reason").isNull(), F.concat(F.lit("unusable flight record: "), F.col("reason"))
        )
        return records.where(check.isNull()).drop("reason")
    if on_error != QUARANTINE:
        raise ValueError(f"on_error must be {QUARANTINE!r} or {FAIL!r}, got {on_error!r}")
    return records.where(F.col("reason").isNull()).drop("reason")


def rejected(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNotNull())
