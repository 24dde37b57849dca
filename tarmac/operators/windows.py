"""Sliding event-time windows aligned to the epoch.

A window ``[start, start + size)`` starts at every multiple of the slide since
1970-01-01 UTC; a row belongs to every window covering its time, so with an odd
size some rows fall in three windows rather than two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000
# Seconds from 1970 that a timestamp can hold, and a window size beyond which sums could overflow.
TIMESTAMP_SECONDS = 9_223_372_036_854
LONGEST_SECONDS = 1 << 61


def assign_windows(
    df: DataFrame,
    time_col: str,
    window_seconds: int | str | Column,
    slide_seconds: int | str | Column,
) -> DataFrame:
    """Add a ``window`` struct (``start``, ``end``), one output row per covering window.

    With fixed sizes this is Spark's own ``window`` (an ``Expand`` inside one
    code-generated stage); it keeps the time column's watermark, so a streaming
    aggregation grouped by ``window`` can close windows. Sizes given as columns,
    which differ per row (one per submitted run), are expanded with column
    arithmetic instead (batch only).
    """
    timed = df.where(F.col(time_col).isNotNull())
    if isinstance(window_seconds, int) and isinstance(slide_seconds, int):
        if slide_seconds <= 0 or window_seconds < slide_seconds:
            raise ValueError(f"bad window {window_seconds} s / slide {slide_seconds} s")
        w = F.window(time_col, f"{window_seconds} seconds", f"{slide_seconds} seconds")
        return timed.withColumn("window", w)
    return _assign_by_column(timed, time_col, _as_col(window_seconds), _as_col(slide_seconds))


def _as_col(x: int | str | Column) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _in_range(seconds: Column) -> Column:
    return F.greatest(F.lit(-TIMESTAMP_SECONDS), F.least(seconds, F.lit(TIMESTAMP_SECONDS)))


def _assign_by_column(df: DataFrame, time_col: str, size_s: Column, slide_s: Column) -> DataFrame:
    """Whole seconds are enough: sizes, slides and so all window bounds are whole seconds.
    Bounds outside the range of a timestamp become its first or last second."""
    t = F.floor(F.unix_micros(F.col(time_col)) / MICROS).cast("long")
    size = F.least(size_s.cast("long"), F.lit(LONGEST_SECONDS))
    slide = F.least(slide_s.cast("long"), F.lit(LONGEST_SECONDS))
    last = t - F.pmod(t, slide)
    count = F.ceil(size / slide).cast("long")
    first = last - (count - 1) * slide
    starts = F.filter(F.sequence(first, last, slide), lambda s: s + size > t)
    out = df.withColumn("_start", F.explode(starts))
    window = F.struct(
        F.timestamp_seconds(_in_range(F.col("_start"))).alias("start"),
        F.timestamp_seconds(_in_range(F.col("_start") + size)).alias("end"),
    )
    return out.withColumn("window", window).drop("_start")


def window_columns() -> list[Column]:
    """``window_start`` and ``window_end`` from the ``window`` struct."""
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def pane_columns(time_col: str, window_seconds: int, slide_seconds: int) -> dict[str, Column]:
    """``pane_start`` (microseconds since 1970) and ``pane_in_rest``: the stretch between two neighbouring window bounds that holds a time.

    Windows start at every multiple of the slide and end the rest of size / slide after one. So a slide has two
    panes, before and after the ends, or one if there is no rest; every window is made of whole panes.
    """
    if slide_seconds <= 0 or window_seconds < slide_seconds:
        raise ValueError(f"bad window {window_seconds} s / slide {slide_seconds} s")
    micros, rest = F.unix_micros(time_col), window_seconds % slide_seconds
    into = F.pmod(micros, F.lit(slide_seconds * MICROS))
    return {"pane_start": micros - into, "pane_in_rest": into < rest * MICROS}


def pane_windows(window_seconds: int, slide_seconds: int) -> Column:
    """All windows that hold a pane of :func:`pane_columns`."""
    whole, slide = window_seconds // slide_seconds, slide_seconds * MICROS
    back = F.sequence(F.lit(0), F.when(F.col("pane_in_rest"), F.lit(whole)).otherwise(F.lit(whole - 1)))

    def window(steps: Column) -> Column:
        start = F.col("pane_start") - steps * slide
        return F.struct(F.timestamp_micros(start).alias("start"), F.timestamp_micros(start + window_seconds * MICROS).alias("end"))

    return F.transform(back, window)
