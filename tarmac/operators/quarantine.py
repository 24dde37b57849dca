"""Setting rows aside: write them with their reason and report a count per reason."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("tarmac")


def any_counted(found: Observation) -> bool:
    """Whether an observed count is above zero, or may be: where no row reaches a shuffle,
    Spark simplifies the plan while it runs and the counts taken before that shuffle are lost."""
    try:
        return any(found.get.values())
    except Py4JJavaError:
        return True


def set_aside(
    rows: DataFrame,
    path: str,
    reasons: Sequence[str],
    reason_col: str = "reason",
    name: str = "quarantine",
) -> dict[str, int]:
    """Append ``rows`` to a quarantine folder and return the count per reason.

    The counts are gathered by an observation on the same write, so the rows are
    read once. Every reason gets a count, zero when none occurred; the counts are
    also written beside the rows (``<path>/_counts``) and logged.
    """
    obs = Observation(name)
    observed = rows.observe(
        obs,
        *[F.count_if(F.col(reason_col) == r).alias(r) for r in reasons],
        F.count(F.lit(1)).alias("_all"),
    )
    observed.write.mode("append").parquet(path)
    counts = {k: int(v or 0) for k, v in obs.get.items()}
    counts.pop("_all", None)
    write_counts(rows.sparkSession, counts, f"{path}/_counts")
    log.info("%s: set aside %s", name, counts)
    return counts


def write_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    rows = [(k, int(v)) for k, v in counts.items()]
    spark.createDataFrame(rows, "reason string, rows bigint").coalesce(1).write.mode(
        "append"
    ).json(path)
