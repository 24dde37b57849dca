"""Merging the stats table's many small files while streams append to it and maps and histories read it.

A merge writes the rows of all files appended so far to a new folder, by airport and time, and then counts in one
step: with its version's success marker. Until then readers see the appended files, afterwards the merged ones.
Files that arrive meanwhile aren't part of the merge and are read as before. A merge that stops half-way
leaves a folder that no version names.

A merge also takes in earlier merges that aren't larger than what it has gathered, newest first. So folders grow in
steps, their number follows the logarithm of the data, and a row is rewritten as often. Replaced files stay,
since readers that began before the merge still use them; :func:`replaced_files` says which of them are old enough to delete.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.stats_table import STATS_SCHEMA, create_latest_view, newest_version

FILE_BYTES = 128 * 1024 * 1024
LAYOUT = ("airport", "timestamp", "num_flights", "dep_delay", "arr_delay")


def _folder(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def data_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Name, size and time (milliseconds) of the files appended to the table."""
    fs, base = _folder(spark, path)
    found = {s.getPath().getName(): (s.getLen(), s.getModificationTime()) for s in fs.listStatus(base) if s.isFile()}
    return {name: about for name, about in found.items() if name[0] not in "._"}


def merge_small_files(spark: SparkSession, path: str, views: tuple[str, ...] = (), file_bytes: int = FILE_BYTES) -> int:
    """Merge all files appended to the stats table at ``path`` since the last merge; returns how many there were.

    ``views`` are the latest-row views of the table; they are saved again over the new version. Any number of streams and
    jobs may append and read meanwhile, but only one merge of a table runs at a time.
    """
    version = newest_version(spark, path)
    fresh = {name: size for name, (size, _) in data_files(spark, path).items() if name not in version.replaced}
    if not fresh:
        return 0
    gathered, taken, left = sum(fresh.values()), [], []
    for name in reversed(version.merged):
        fs, folder = _folder(spark, f"{path}/_merged/{name}")
        size = fs.getContentSummary(folder).getLength()
        if not left and size <= gathered:
            gathered += size
            taken.append(name)
        else:
            left.append(name)

    number = version.number + 1
    name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    rows = spark.read.schema(STATS_SCHEMA).parquet(*[f"{path}/{f}" for f in fresh], *[f"{path}/_merged/{f}" for f in taken])
    laid_out = rows.repartitionByRange(math.ceil(gathered / file_bytes), *LAYOUT).sortWithinPartitions(*LAYOUT)
    laid_out.write.option("parquet.bloom.filter.enabled#airport", "true").parquet(f"{path}/_merged/{name}")

    entries = [("merged", f) for f in (*left, name)] + [("replaced", f) for f in (*version.replaced, *fresh)]
    spark.createDataFrame(entries, "kind string, name string").coalesce(1).write.parquet(f"{path}/_versions/{number:09d}")
    for view in views:
        create_latest_view(spark, path, view)
    return len(fresh)


def replaced_files(spark: SparkSession, path: str, hours: float = 24) -> DataFrame:
    """Paths of appended files that a merge replaced at least ``hours`` ago: no reader that began since needs them.

    Deleting them is left to whoever owns the table.
    """
    version = newest_version(spark, path)
    schema = "path string, bytes bigint"
    if not version.number:
        return spark.createDataFrame([], schema)
    seen = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path}/_versions")
    old = F.col("modificationTime") <= F.current_timestamp() - F.make_dt_interval(hours=F.lit(int(hours)), secs=F.lit(hours % 1 * 3600))
    settled = seen.where(old & F.col("path").endswith(".parquet")).select("path").collect()
    names = spark.read.schema("kind string, name string").parquet(*[r["path"] for r in settled]).where("kind = 'replaced'").distinct() if settled else None
    files = data_files(spark, path)
    done = {r["name"] for r in names.collect()} if names is not None else set()
    return spark.createDataFrame([(f"{path}/{name}", size) for name, (size, _) in sorted(files.items()) if name in done], schema)
