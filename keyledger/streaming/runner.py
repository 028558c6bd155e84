"""Starting, naming and draining streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyledger.session import temporary_tables


def checkpoint_path(state_root: str, name: str) -> str:
    """Checkpoint folder of the query ``name``: its read position and state live here."""
    return f"{state_root.rstrip('/')}/checkpoints/{name}"


def append_writer(df: DataFrame, name: str, path: str, state_root: str,
                  partition_by: list[str] | None = None) -> DataStreamWriter:
    """Append new rows to a Parquet topic with the file sink, which commits exactly once per batch."""
    writer = (df.writeStream.queryName(name).format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint_path(state_root, name)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def batch_writer(df: DataFrame, name: str, state_root: str, write: Callable[[DataFrame, int], None],
                 output_mode: str = "update") -> DataStreamWriter:
    """Hand each micro-batch to ``write``; the position is saved only after ``write`` returns.

    If ``write`` raises, the query fails without saving its position and the
    batch is replayed on restart, so ``write`` must replace, not add to, any
    output of an earlier attempt of the same batch id.  Intermediate tables that
    ``write`` stores are removed after each batch.
    """
    def write_and_clear(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            write(batch, batch_id)

    return (df.writeStream.queryName(name).outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path(state_root, name)).foreachBatch(write_and_clear))


def console_writer(df: DataFrame, name: str, state_root: str, truncate: bool = False) -> DataStreamWriter:
    return (df.writeStream.queryName(name).format("console").outputMode("append")
            .option("truncate", str(truncate).lower())
            .option("checkpointLocation", checkpoint_path(state_root, name)))


def _finish(queries: list[StreamingQuery], timeout_seconds: float | None) -> None:
    """Wait for the queries; raise what failed, or stop them and raise if the time runs out."""
    for query in queries:
        ended = query.awaitTermination(timeout_seconds)
        if query.exception() is not None:
            raise query.exception()
        if timeout_seconds is not None and not ended:
            for other in queries:
                other.stop()
            raise TimeoutError(f"query {query.name} did not finish within {timeout_seconds} seconds")


def drain(writer: DataStreamWriter, timeout_seconds: float | None = None) -> StreamingQuery:
    """Run the query over everything available now, then stop it."""
    query = writer.trigger(availableNow=True).start()
    _finish([query], timeout_seconds)
    return query


def drain_all(writers: list[DataStreamWriter], timeout_seconds: float | None = None) -> list[StreamingQuery]:
    """Run independent queries over everything available now, side by side, then stop them.

    Queries that read another query's output must be drained after it instead.
    """
    queries = [w.trigger(availableNow=True).start() for w in writers]
    _finish(queries, timeout_seconds)
    return queries


def start(writer: DataStreamWriter, interval: str = "10 seconds") -> StreamingQuery:
    """Start a continuous query that processes new records every ``interval``."""
    return writer.trigger(processingTime=interval).start()
