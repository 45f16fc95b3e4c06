"""Running streaming operators into tables, restartable from their checkpoints.

``run_keyed`` writes an update-mode aggregation through the changelog sink;
``run_append`` writes an append-only stream with Spark's file sink, whose own log makes
every micro-batch land exactly once. Both keep their progress in ``checkpoint``: running
again with the same paths resumes after the last committed micro-batch, losing and
repeating nothing.

``available_now=True`` processes everything available and stops (a scheduled run);
otherwise the query keeps running and the caller owns the returned handle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ratecraft.streaming.changelog import ChangelogSink


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on the executors' disks, unless the
    session names a state store itself. State that grows with the stream, such as the ids of
    all events seen, then does not have to fit in memory."""
    if spark.conf.get(STATE_STORE, ""):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
    return query


def _start(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with disk_backed_state(spark):
        query = writer.start()
    return _finish(query, available_now)


def run_keyed(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, keys: list[str] | None = None
) -> StreamingQuery:
    """Keep a keyed table current from an aggregation (update output mode). With ``keys``, the
    whole table is stored now and then, so that reading it stays fast."""
    writer = stream.writeStream.outputMode("update").foreachBatch(ChangelogSink(table, keys))
    return _start(writer, stream.sparkSession, checkpoint, available_now)


def run_batches(
    stream: DataFrame, target: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hand the changed rows of each micro-batch (update output mode) to ``target``, which must
    leave the same behind when it gets a batch again after a stop."""
    return _start(stream.writeStream.outputMode("update").foreachBatch(target), stream.sparkSession, checkpoint, available_now)


def run_append(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every row of an append-only stream to a Parquet table, exactly once."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", table)
    return _start(writer, stream.sparkSession, checkpoint, available_now)


def closed_with_open(
    spark: SparkSession,
    table: str,
    schema: StructType,
    open_days: Callable[[Column], DataFrame],
    day: str = "day_start",
) -> DataFrame:
    """Day windows as of now: every window the stream has closed and written (once, to
    ``table``), plus provisional rows for the days after the last closed one.

    The watermark closes a day only once no on-time event for it can still arrive, so at
    any moment the newest days are still open. ``open_days(last)`` computes the days after
    ``last`` (the newest closed day, null when none is closed) from the input; it should
    filter its input on ``last`` before aggregating, so it reads only the open days' rows.
    """
    try:
        closed = spark.read.schema(schema).parquet(table)
    except AnalysisException:
        closed = spark.createDataFrame([], schema)
    last = closed.select(F.max(day)).scalar()
    provisional = open_days(last).where(last.isNull() | (F.col(day) > last))
    return closed.unionByName(provisional.select(*schema.fieldNames()))
