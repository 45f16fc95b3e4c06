"""Keyed tables kept current by appending changed rows, stored as a changelog of batches.

A streaming aggregation in update mode emits, per micro-batch, only the keys whose value
changed; a scheduled upsert likewise knows which rows it changes. Each batch goes into its own
folder ``batch_id=<n>``, and ``read_current`` reads the table as of the latest batch by keeping,
per key, the row of the highest batch. Only wholly written batches are read, a committed
micro-batch is never written again after a restart, and nothing is ever deleted.

So that reading does not slow down as history grows, the whole current table is written as a
snapshot every so many batches; readers start from the newest snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
#: Hidden from readers that take the changelog folder as a plain Parquet table.
SNAPSHOTS = "_snapshots"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def batch_ids(spark: SparkSession, path: str, committed: bool = True) -> list[int]:
    """Ids of the batches in ``path``, ascending: the wholly written ones, or all."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH}=*" + ("/_SUCCESS" if committed else ""))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [status.getPath().getParent() if committed else status.getPath() for status in found or []]
    return sorted(int(folder.getName().split("=")[1]) for folder in folders)


@dataclass
class ChangelogSink:
    """``foreachBatch`` target that appends each micro-batch to a changelog folder, and every
    ``snapshot_every`` batches stores the whole table if its ``keys`` are known."""

    path: str
    keys: list[str] | None = None
    snapshot_every: int = 50

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{self.path}/{BATCH}={batch_id}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            batch.write.mode("append").parquet(target)
        if self.keys is not None and (batch_id + 1) % self.snapshot_every == 0:
            write_snapshot(spark, self.path, self.keys, batch_id)


def write_snapshot(spark: SparkSession, path: str, keys: list[str], batch_id: int) -> None:
    """Store the whole table as of the batch ``batch_id``, its latest, unless that was done."""
    snapshot = f"{path}/{SNAPSHOTS}/{BATCH}={batch_id}"
    if not path_exists(spark, f"{snapshot}/_SUCCESS"):
        read_current(spark, path, keys).write.mode("append").parquet(snapshot)


def next_batch(spark: SparkSession, path: str) -> str:
    """The folder of the batch after all that were begun in ``path``, finished or not."""
    ids = batch_ids(spark, path, committed=False)
    return f"{path}/{BATCH}={ids[-1] + 1 if ids else 0}"


def append_changes(changes: DataFrame, path: str, keys: list[str] | None = None, snapshot_every: int = 50) -> DataFrame:
    """Write the rows that a scheduled job changes as one new batch, and return them as stored.

    The batch becomes visible when its write has committed; what a stopped run left behind is
    never read. If the table's ``keys`` are given, every ``snapshot_every`` batches the whole
    table is stored too."""
    target = next_batch(changes.sparkSession, path)
    changes.write.mode("errorifexists").parquet(target)
    batch_id = int(target.rpartition("=")[2])
    if keys is not None and (batch_id + 1) % snapshot_every == 0:
        write_snapshot(changes.sparkSession, path, keys, batch_id)
    return changes.sparkSession.read.schema(changes.schema).parquet(target)


def read_batches(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    """The rows of the given batches, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(*[f"{path}/{BATCH}={i}" for i in ids])


def read_current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The table as of the latest batch: per key, the row of the highest batch.

    With no keys the table is a single row. Returns None when no batch has been written yet.
    """
    ids = batch_ids(spark, path)
    if not ids:
        return None
    snapshots = batch_ids(spark, f"{path}/{SNAPSHOTS}")
    newer = [i for i in ids if not snapshots or i > snapshots[-1]]
    parts = [read_batches(spark, f"{path}/{SNAPSHOTS}", snapshots[-1:])] if snapshots else []
    parts += [read_batches(spark, path, newer)] if newer else []
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("_v")
    current = log.groupBy(*keys).agg(newest).where(F.col("_v").isNotNull())
    return current.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
