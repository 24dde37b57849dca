"""The stats table: an append-only Parquet table of seven columns, and its views.

Appends add files to the table's folder. ``compaction`` merges them into larger ones below ``_merged`` and notes
each merge as a version below ``_versions``: which merged folders count from then on, and which appended
files they replace. A reader takes the newest version and every appended file that it doesn't replace.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import location_label_sql
from tarmac.operators.aggregate import STATS_COLUMNS
from tarmac.operators.serving import ORDER, VIEW_COLUMNS
from tarmac.session import committed_folders, path_exists

STATS_SCHEMA = (
    "airport string, latitude double, longitude double, timestamp timestamp, "
    "dep_delay double, arr_delay double, num_flights bigint"
)
LATEST_SCHEMA = (
    "airport string, arr_delay double, dep_delay double, timestamp timestamp, "
    "latitude double, longitude double, num_flights bigint, location string"
)
_TYPES = dict(c.strip().split(" ") for c in STATS_SCHEMA.split(","))


def as_stats_rows(df: DataFrame) -> DataFrame:
    """The seven stats-table columns with their table types (window columns dropped)."""
    return df.select(*[F.col(c).cast(_TYPES[c]).alias(c) for c in STATS_COLUMNS])


def append_stats(df: DataFrame, path: str) -> None:
    """Append stats rows, creating the table if absent; nothing is de-duplicated."""
    as_stats_rows(df).write.mode("append").parquet(path)


def create_stats_table(spark: SparkSession, path: str) -> None:
    """An empty stats table, unless there is one."""
    if not path_exists(spark, path):
        append_stats(spark.createDataFrame([], STATS_SCHEMA), path)


@dataclass
class Version:
    """What counts of a stats table besides newly appended files."""

    number: int
    merged: list[str]
    replaced: list[str]


def newest_version(spark: SparkSession, path: str) -> Version:
    """The newest merge of the table (number 0: it was never merged)."""
    if not path_exists(spark, f"{path}/_versions"):
        return Version(0, [], [])
    name = max(committed_folders(spark, f"{path}/_versions"), default=None)
    if name is None:
        return Version(0, [], [])
    entries = spark.read.schema("kind string, name string").parquet(f"{path}/_versions/{name}").collect()
    names = {kind: sorted(e["name"] for e in entries if e["kind"] == kind) for kind in ("merged", "replaced")}
    return Version(int(name), names["merged"], names["replaced"])


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the table once, whether its file has been merged or not."""
    version = newest_version(spark, path)
    appended = spark.read.schema(STATS_SCHEMA).parquet(path)
    if not version.number:
        return appended
    columns = [F.col(c) for c in _TYPES]
    fresh = appended.where(~F.col("_metadata.file_name").isin(version.replaced)).select(*columns)
    return fresh.unionByName(spark.read.schema(STATS_SCHEMA).parquet(*[f"{path}/_merged/{name}" for name in version.merged]))


def _stats_sql(spark: SparkSession, path: str) -> str:
    """:func:`read_stats` as SQL for a view."""
    version, columns = newest_version(spark, path), ", ".join(_TYPES)
    if not version.number:
        return f"parquet.`{path}`"
    replaced = ", ".join(f"'{name}'" for name in version.replaced)
    parts = [f"SELECT {columns} FROM parquet.`{path}` WHERE _metadata.file_name NOT IN ({replaced})"]
    parts += [f"SELECT {columns} FROM parquet.`{path}/_merged/{name}`" for name in version.merged]
    return f"({' UNION ALL '.join(parts)})"


def create_latest_view(spark: SparkSession, path: str, view: str = "flightdelays") -> DataFrame:
    """Save the newest-row-per-airport query as a named view over the table folder.

    The view is stored in the catalog as SQL text and analysed again on every use, so
    it outlives the session where the catalog does, and the folder is listed afresh:
    rows appended after its creation are included. A merge of the table's files
    saves it again (``compaction``).
    """
    order = ", ".join(ORDER)
    label = location_label_sql("latitude", "longitude")
    fields = ", ".join(f"best.{c} AS {c}" for c in ORDER)
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT airport, arr_delay, dep_delay, timestamp, latitude, longitude, num_flights,
               {label} AS location
        FROM (
          SELECT airport, {fields}
          FROM (SELECT airport, max(struct({order})) AS best FROM {_stats_sql(spark, path)} GROUP BY airport)
        )
        """
    )
    return spark.table(view).select(*VIEW_COLUMNS)
