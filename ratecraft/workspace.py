"""Where jobs keep the tables they write.

A fitted mean model, an ingested ratings table, a stream's changelog and its progress all
live under one folder that every executor can reach: the session's ``spark.checkpoint.dir``
(the same folder Spark uses to cut lineage). When a session leaves it unset, the
session's warehouse folder is used instead, which on a cluster is also shared storage.

Each job run writes into a fresh sub-folder named by a random id, so runs never overwrite
each other. Only a ``ReplacedTable`` and ``passing_tables`` remove folders: new ones that were made
under them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folders named inside the innermost ``passing_tables``.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs: ``spark.checkpoint.dir`` or the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ratecraft"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    folder = f"{shared_dir(spark)}/ratecraft/{name}/{uuid.uuid4().hex}"
    if (made := _passing.get()) is not None:
        made.append(folder)
    return folder


def _remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that jobs stored inside, at its end: for steps whose results are collected by then."""
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for folder in made:
            _remove_folder(spark, folder)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored table.

    The write is one Spark job with an atomic commit: a failed job leaves no committed
    files, and the returned DataFrame reads the stored files, so later stages start from
    disk instead of recomputing the lineage.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ReplacedTable:
    """A table that a job stores anew in each of its steps, where a step needs only the one before.

    Each version gets a fresh folder. Once it is written, the version before is removed, so
    the steps together take no more disk than two of them."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name = spark, name
        self._folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        folder = fresh_path(self._spark, self._name)
        table = save_table(df, folder)
        self.remove()
        self._folder = folder
        return table

    def remove(self) -> None:
        """Remove the last version, if there is one."""
        if self._folder is not None:
            _remove_folder(self._spark, self._folder)
            self._folder = None
