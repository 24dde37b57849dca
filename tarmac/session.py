"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """All times in the data are UTC; pin the session zone so that parsing and
    formatting of payload text never depend on the cluster's local zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a session on one machine may name none; a fresh temporary folder is then
    taken and registered as the checkpoint folder. On a cluster every executor
    would write to its own disk, so a missing setting is an error there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="tarmac-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/tarmac/{job}-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, job: str, work_dir: str | None) -> str:
    """A new folder for one run of a batch job, under ``work_dir`` if given, so that a
    rerun neither reads nor adds to what an earlier run wrote."""
    if work_dir is None:
        return new_work_dir(spark, job)
    return f"{work_dir.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of its own file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def move_data_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the data files of one finished write into a table's folder as ``prefix-<n>``,
    those of a partition into the same partition of the table.

    Files moved by an earlier, interrupted call are no longer in ``source``, so calling
    this again only finishes the job.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(source)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and "=" in name:
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target, name))
            move_data_files(spark, f"{source}/{name}", f"{target}/{name}", prefix)
        elif name.startswith("part-"):
            moved = jvm.org.apache.hadoop.fs.Path(target, f"{prefix}-{name}")
            if not fs.rename(status.getPath(), moved):
                raise OSError(f"cannot move {status.getPath()} to {moved}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that hold a completed Spark write
    (a ``_SUCCESS`` marker); an empty list when ``path`` does not exist."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    names = []
    for status in fs.listStatus(base):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                names.append(child.getName())
    return names


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
