"""Sliding-window sizes from run options, and window starts as column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.payload import DECIMAL_PATTERN

DEFAULT_INTERVAL_MINUTES = 15
DEFAULT_SPEEDUP = 1
MIN_WINDOW_SECONDS = 2
_BIGINT_END = 2.0**63


def window_size_seconds(interval_minutes: float, speedup: float) -> tuple[int, int]:
    """Window size and slide in whole seconds, truncating as the options are read.

    ``size = int(60 * (interval / speedup))`` and ``slide = size // 2``; interval 41
    with speed-up 10 gives 245 and 122. A speed-up that is not positive or a size
    under 2 s (a zero slide) is rejected.
    """
    interval = float(interval_minutes)
    speed = float(speedup)
    if not speed > 0:
        raise ValueError(f"speed-up must be positive, got {speedup!r}")
    size = int(60 * (interval / speed))
    if size < MIN_WINDOW_SECONDS:
        raise ValueError(f"window of {size} s is too small (interval {interval_minutes}, speed-up {speedup})")
    return size, size // 2


def option_number(text: Column) -> Column:
    """An option typed on a command line, as a double; null unless a decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def window_sizes(interval_text: Column, speedup_text: Column) -> tuple[Column, Column, Column]:
    """(window_seconds, slide_seconds, valid) columns for typed run options."""
    interval = option_number(interval_text)
    speedup = option_number(speedup_text)
    raw = F.lit(60.0) * F.try_divide(interval, speedup)
    valid = F.coalesce(
        (speedup > 0) & (raw >= MIN_WINDOW_SECONDS) & (raw < _BIGINT_END), F.lit(False)
    )
    size = F.when(valid, raw.cast("long"))
    slide = F.when(valid, F.floor(size / 2).cast("long"))
    return size, slide, valid
