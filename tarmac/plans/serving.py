"""Serving jobs over the stats table: history, latest view, map data, merging."""

from __future__ import annotations

import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import tables
from tarmac.operators import serving
from tarmac.sources.stats_table import LATEST_SCHEMA, create_latest_view
from tarmac.session import committed_folders, pin_utc

log = logging.getLogger("tarmac")
LATEST_VIEW = "flightdelays"


def airport_delay_history(spark: SparkSession, tables_dir: str, airport: str | None = None) -> DataFrame:
    """Every stats row of one airport, oldest first.

    Without an airport code, the code with the most rows is served.
    """
    pin_utc(spark)
    stats = tables.read_table(spark, tables_dir, tables.DELAY_STATS)
    code = airport if airport is not None else serving.busiest_airport(stats)
    return serving.history(stats, code)


def latest_delays_view(spark: SparkSession, tables_dir: str, view: str = LATEST_VIEW) -> DataFrame:
    """The newest stats row per airport with its "lat,lon" label, saved as a named
    view that follows later appends to the stats table."""
    pin_utc(spark)
    return create_latest_view(spark, tables.table_path(tables_dir, tables.DELAY_STATS), view)


def delay_map_metrics(spark: SparkSession, tables_dir: str, view: str = LATEST_VIEW) -> DataFrame:
    """Arrival delay, departure delay and flight count per location of the latest view."""
    return serving.map_metrics(latest_delays_view(spark, tables_dir, view))


_VERSION = re.compile(r"^v(\d{6,})__(.+)$")


def _batch_key(batch_id: str) -> str:
    """A folder-name-safe key of a batch id (readable part plus a full hash)."""
    readable = re.sub(r"[^A-Za-z0-9_.-]", "-", batch_id)[:60]
    return f"{readable}-{hashlib.sha256(batch_id.encode()).hexdigest()}"


class LatestTable:
    """A latest-row-per-airport table kept up to date by merging batches into it.

    Each merge writes a new version of the table (one row per airport) to a folder
    named for its version and batch, e.g. ``v000003__day-2025-04-03-<hash>``. A
    version counts once its write has completed (Spark's ``_SUCCESS`` marker), so
    a crash mid-write leaves nothing that is read, and a batch whose version
    exists is skipped: a rerun or a restarted stream changes nothing.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir
        self.versions: dict[str, tuple[int, str]] = {}
        for name in committed_folders(spark, table_dir):
            m = _VERSION.match(name)
            if m:
                self.versions[m.group(2)] = (int(m.group(1)), name)

    def _current(self) -> tuple[int, str] | None:
        return max(self.versions.values()) if self.versions else None

    def read(self) -> DataFrame | None:
        current = self._current()
        if current is None:
            return None
        return self.spark.read.schema(LATEST_SCHEMA).parquet(f"{self.table_dir}/{current[1]}")

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Upsert one batch of stats rows; returns whether it was merged."""
        key = _batch_key(batch_id)
        if key in self.versions:
            log.info("batch %s already merged into %s", batch_id, self.table_dir)
            return False
        current = self._current()
        version = 0 if current is None else current[0] + 1
        folder = f"v{version:06d}__{key}"
        merged = serving.merge_latest(self.read(), batch)
        merged.write.mode("errorifexists").parquet(f"{self.table_dir}/{folder}")
        self.versions[key] = (version, folder)
        return True


def read_latest_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current version of a latest-row table, or None before its first merge."""
    return LatestTable(spark, table_dir).read()


def merge_latest_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: str) -> bool:
    """Upsert one batch of stats rows into the latest-row table at ``table_dir``."""
    return LatestTable(spark, table_dir).merge(batch, batch_id)
