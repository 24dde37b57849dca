"""Intermediate tables that a job reads more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import new_work_dir, remove_own_folder

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again: later steps start from the
    files, so a lost executor costs no more than the step that it was working on."""
    folder = new_work_dir(df.sparkSession, name)
    made = _made.get()
    if made is not None:
        made.append(folder)
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


@contextmanager
def used_up(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end the tables that ``stored`` wrote inside it. Write what you want to keep before then;
    a result that is only planned still reads them. Tables of an outer ``used_up`` stay until that one ends."""
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for folder in made:
            remove_own_folder(spark, folder)
