"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.session import job_folder

#: Folders that ``stored`` made in this run, by the table that reads them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that returns to what it was."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Shuffle files of a query that runs inside are deleted as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, so that a job of
    many steps may hold the shuffles of all of them at once.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside pass rows to Python functions in batches of about 4 MB, or one row.

    Otherwise a batch may hold 64 MB. Each task keeps a batch outside the JVM's heap, with room to
    grow, and once more in Python, so large rows take much of an executor's memory.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The lineage ends there: a lost executor costs no more than the tasks that read the
    table, and a plan that uses the table twice computes it once.
    """
    path = job_folder(df.sparkSession, job)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Free the disk space of a table that ``stored`` returned; reading it later fails. Other tables are left alone."""
    path = _FOLDERS.pop(table, None)
    if path:
        table.sparkSession.range(0).write.mode("overwrite").parquet(path)


def row_key() -> Column:
    """One value for a document's id and text, to join verdicts back to whole rows; nulls count as values."""
    return F.xxhash64("doc_id", "text")
