"""Column expressions that read the comma-separated flight record.

A record is plain text split on every comma; quotes mean nothing, so a quoted
comma shifts every later field. Each event type keeps its five fields at fixed
1-based positions. The expressions here never raise on bad input: they yield a
reason column instead, so jobs can set bad rows aside or fail on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldLayout:
    """1-based positions of the fields a statistics job reads from one event type."""

    airport: int
    time: int
    delay: int
    latitude: int
    longitude: int

    @property
    def min_fields(self) -> int:
        return max(self.airport, self.time, self.delay, self.latitude, self.longitude)


# Payload positions of a departure: origin code, actual departure time,
# departure delay, origin latitude, origin longitude.
DEPARTED = FieldLayout(airport=9, time=15, delay=16, latitude=28, longitude=29)
# Payload positions of an arrival: destination code, actual arrival time,
# arrival delay, destination latitude, destination longitude.
ARRIVED = FieldLayout(airport=13, time=22, delay=23, latitude=31, longitude=32)

STATS_EVENT_TYPES = ("departed", "arrived")
ROUTED_EVENT_TYPES = ("departed", "arrived", "wheelsoff")

# Reasons a departed or arrived record cannot be used, in the order they are checked.
BAD_UTF8 = "bad_utf8"
TOO_FEW_FIELDS = "too_few_fields"
BAD_DELAY = "bad_delay"
BAD_COORDINATE = "bad_coordinate"
BAD_TIMESTAMP = "bad_timestamp"
RECORD_REASONS = (BAD_UTF8, TOO_FEW_FIELDS, BAD_DELAY, BAD_COORDINATE, BAD_TIMESTAMP)
# Reasons that the job's num_flight_record_errors counter counts.
DECODE_REASONS = (BAD_UTF8, TOO_FEW_FIELDS)

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NAN_PATTERN = r"^(?i)nan\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def split_fields(payload: Column) -> Column:
    """Split on every comma, keeping empty fields; quotes are not special."""
    return F.split(payload, ",", -1)


def field(fields: Column, position: int) -> Column:
    """The field at a 1-based position, or null when the record is shorter."""
    return F.try_element_at(fields, F.lit(position))


def pick(event_type: Column, name: str, fields: Column) -> Column:
    """The named field for the row's event type (arrivals and departures differ)."""
    return F.when(event_type == "arrived", field(fields, getattr(ARRIVED, name))).otherwise(
        field(fields, getattr(DEPARTED, name))
    )


def min_fields(event_type: Column) -> Column:
    return F.when(event_type == "arrived", F.lit(ARRIVED.min_fields)).otherwise(
        F.lit(DEPARTED.min_fields)
    )


def is_decimal(text: Column) -> Column:
    """A plain decimal number once surrounding spaces are trimmed."""
    return F.coalesce(F.trim(text).rlike(DECIMAL_PATTERN), F.lit(False))


def is_delay(text: Column) -> Column:
    """A delay is a decimal number or ``nan`` (which makes its side's mean null)."""
    trimmed = F.trim(text)
    return F.coalesce(trimmed.rlike(DECIMAL_PATTERN) | trimmed.rlike(NAN_PATTERN), F.lit(False))


def to_delay(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def is_blank(text: Column) -> Column:
    return F.trim(text) == ""


def parse_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC whatever the session zone; null if invalid."""
    return F.when(
        text.rlike(TIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def is_time_or_blank(text: Column) -> Column:
    return F.coalesce(is_blank(text) | parse_time(text).isNotNull(), F.lit(False))


def record_reason(
    event_type: Column,
    fields: Column,
    n_fields: Column,
    utf8_ok: Column | None = None,
) -> Column:
    """First reason a departed or arrived record is unusable, or null when valid."""
    if utf8_ok is not None:
        reason = F.when(~utf8_ok, F.lit(BAD_UTF8))
        reason = reason.when(n_fields < min_fields(event_type), F.lit(TOO_FEW_FIELDS))
    else:
        reason = F.when(n_fields < min_fields(event_type), F.lit(TOO_FEW_FIELDS))
    return (
        reason.when(~is_delay(pick(event_type, "delay", fields)), F.lit(BAD_DELAY))
        .when(
            ~is_decimal(pick(event_type, "latitude", fields))
            | ~is_decimal(pick(event_type, "longitude", fields)),
            F.lit(BAD_COORDINATE),
        )
        .when(~is_time_or_blank(pick(event_type, "time", fields)), F.lit(BAD_TIMESTAMP))
    )
