"""Repeatable jitter for replaying an event log out of order.

Each row's delay comes from a hash of a seed and the row's id rather than from a
random generator, so it does not depend on partitioning and a rerun gives the
same log. ``u`` is the first eight hex digits of MD5("<seed>:<id>") over 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIFORM = "uniform"
EXPONENTIAL = "exp"
DEFAULT_SEED = 42
# The largest delay either mode adds: the exponential form at u = 0.
MAX_JITTER_SECONDS = 229


def unit_hash(row_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1) fixed by the seed and the row id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2**32))


def uniform_seconds(u: Column) -> Column:
    """91 to 120 seconds, uniform."""
    return F.round(F.lit(90.5) + F.lit(30.0) * u).cast("long")


def exponential_seconds(u: Column) -> Column:
    """91 to 229 seconds, a truncated exponential with mean about 119."""
    return F.round(F.lit(90.5) - F.lit(30.0) * F.ln(F.lit(0.01) + F.lit(0.99) * u)).cast("long")


def jitter_seconds(row_id: Column, mode: Column | str | None, seed: int = DEFAULT_SEED) -> Column:
    """Seconds to add to a row's time; 0 for any mode but exactly uniform or exp."""
    mode_col = mode if isinstance(mode, Column) else F.lit(mode).cast("string")
    u = unit_hash(row_id, seed)
    return (
        F.when(mode_col == UNIFORM, uniform_seconds(u))
        .when(mode_col == EXPONENTIAL, exponential_seconds(u))
        .otherwise(F.lit(0).cast("long"))
    )


def add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, ts)
