"""Time and number text: range bounds, message time stamps and map location labels."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A range bound: a date and time, optionally followed by " UTC", or a bare date
# meaning midnight UTC.
BOUND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?)?$"
# Message time attribute: whole seconds with a literal "-00:00" offset.
EVENT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'-00:00'"


def parse_bound(text: Column) -> Column:
    """A range bound as a timestamp; null when the text is not a valid bound."""
    stamp = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(
        F.substring(text, 1, 19)
    )
    return F.when(
        text.rlike(BOUND_PATTERN),
        F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def bound_value(text: str | dt.datetime) -> dt.datetime:
    """Parse a job parameter bound with the same rules as :func:`parse_bound`."""
    if isinstance(text, dt.datetime):
        return text if text.tzinfo else text.replace(tzinfo=dt.timezone.utc)
    if not re.match(BOUND_PATTERN, text):
        raise ValueError(f"not a time bound: {text!r}")
    stamp = text if len(text) > 10 else text + " 00:00:00"
    return dt.datetime.strptime(stamp[:19], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)


def event_timestamp_text(ts: Column) -> Column:
    """RFC 3339 text of a time in whole seconds, as carried in a message attribute."""
    return F.date_format(ts, EVENT_TIMESTAMP_FORMAT)


def decimal_text_sql(column: str) -> str:
    """SQL for the shortest round-trip text of a double, always positional.

    Spark prints doubles like Java (``48.7``, ``40.0``) but switches to scientific
    notation below 1e-3 and from 1e7; those few values are re-printed through a
    decimal with trailing zeros dropped. Kept as SQL text so that the DataFrame
    code and saved SQL views share one definition.
    """
    plain = f"cast({column} AS string)"
    positional = (
        f"regexp_replace(regexp_replace(cast(try_cast({column} AS decimal(38,18)) AS string), "
        f"'0+$', ''), '[.]$', '.0')"
    )
    return f"CASE WHEN {plain} LIKE '%E%' THEN {positional} ELSE {plain} END"


def location_label_sql(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """SQL for ``"<lat>,<lon>"``; null when either coordinate is null."""
    return f"concat({decimal_text_sql(latitude)}, ',', {decimal_text_sql(longitude)})"


def location_label(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    return F.expr(location_label_sql(latitude, longitude))
