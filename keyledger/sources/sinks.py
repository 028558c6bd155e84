"""Sinks: append to a topic, batch changelogs, upserts by id, console lines.

Writes are idempotent per batch: a changelog batch goes to its own
``batch_id=N`` folder, written once (a replay finds the completed folder and
keeps it), and an upsert writes a new version of the store.  A retried batch
therefore never adds to its earlier attempt, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyledger.operators.latest import latest_by_key
from keyledger.operators.ordering import RECORD_ORDER


def append_with_report(records: DataFrame, path: str, partitions: int) -> DataFrame:
    """Append one topic's records and report what was written, measured in the same pass.

    Rows (topic, partition, records, first_offset, last_offset, first_timestamp,
    last_timestamp) for the topic's partitions 0 to ``partitions - 1`` that got
    records.  A record of any other partition stops the write.
    """
    seen = Observation()

    def within(p: int) -> Column:
        own = F.col("partition") == p
        offset, time = F.when(own, F.col("offset")), F.when(own, F.col("timestamp"))
        return F.struct(F.count_if(own).alias("records"), F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset"),
                        F.min(time).alias("first_timestamp"), F.max(time).alias("last_timestamp")).alias(f"p{p}")

    known = F.col("partition").between(0, partitions - 1)
    checked = records.withColumn("partition", F.when(known, F.col("partition")).otherwise(
        F.raise_error(F.concat(F.lit("unknown partition "), F.col("partition").cast("string"))).cast("int")))
    checked.observe(seen, F.max("topic").alias("topic"), *map(within, range(partitions))).write.mode("append").parquet(path)
    told = seen.get
    rows = [(told["topic"], p, *told[f"p{p}"]) for p in range(partitions) if told[f"p{p}"]["records"]]
    return records.sparkSession.createDataFrame(
        rows, "topic string, partition int, records long, first_offset long, last_offset long, first_timestamp timestamp, "
              "last_timestamp timestamp")


def save_bucketed(records: DataFrame, table: str, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Save rows as a table whose files are cut and sorted by ``keys``, and return it.

    Grouping or joining it by these keys later needs no shuffle.
    """
    rows = records.repartition(buckets, *keys)  # one file for each bucket
    rows.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
    return records.sparkSession.table(table)


def key_partition(key: Column, partitions: int) -> Column:
    """The partition a key lands in: a stable hash of the key modulo ``partitions``."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def in_key_partitions(records: DataFrame, partitions: int, key: str = "key") -> DataFrame:
    """Records with their ``key_partition``, dealt to tasks and sorted by it and their source position.

    The tasks take ranges, so a partition with a hot key is shared by several
    tasks, whose files follow each other in order.
    """
    order = ["key_partition", "partition", "offset"]
    placed = records.withColumn("key_partition", key_partition(F.col(key), partitions))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


def write_keyed_topic(records: DataFrame, path: str, partitions: int, key: str = "key", mode: str = "append") -> None:
    """Write records to ``partitions`` key partitions: a key's records land together, in their order."""
    in_key_partitions(records, partitions, key).write.mode(mode).partitionBy("key_partition").parquet(path)


def write_batch_once(batch: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write one micro-batch's output to its own folder, once; returns whether it wrote.

    Each attempt writes to a hidden folder beside ``path``, which takes its
    place when the write is complete.  A crash at any point thus leaves either
    the whole output or none that readers see, and a replayed batch keeps a
    folder that an earlier attempt completed.  A folder that holds no data yet is
    written into; one with data but no completion marker did not come from here
    and is reported.
    """
    context = batch.sparkSession.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path
    final = hadoop_path(path)
    files = final.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(hadoop_path(final, "_SUCCESS")):
        return False
    if files.exists(final):
        if any(not s.getPath().getName().startswith(("_", ".")) for s in files.listStatus(final)):
            raise RuntimeError(f"{path} holds files of an incomplete earlier write; inspect it before replaying")
        batch.write.mode("append").partitionBy(*partition_by).parquet(path)
        return True
    attempt = hadoop_path(final.getParent(), f"_attempt-{final.getName().replace('=', '-')}-{uuid.uuid4().hex}")
    batch.write.partitionBy(*partition_by).parquet(attempt.toString())
    if not files.rename(attempt, final):
        raise RuntimeError(f"{attempt.toString()} could not take the place of {path}")
    return True


def write_changelog_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of changed rows to ``path/batch_id=N``, once per batch id."""
    write_batch_once(batch, f"{path.rstrip('/')}/batch_id={batch_id}")


def changelog_writer(path: str):
    """A ``foreachBatch`` function that writes each batch's changed rows with ``write_changelog_batch``.

    The batch is written in a single action, so the stateful plan that
    produced it runs once per batch; a batch with no changed rows leaves an
    empty folder, which readers of the changelog skip.  A replayed batch id
    finds its completed folder and writes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_changelog_batch(batch, batch_id, path)
    return write


def upsert_documents(stored: DataFrame | None, incoming: DataFrame, keys: list[str], document: str,
                     order: tuple[str, ...] | list[str] = RECORD_ORDER) -> DataFrame:
    """The store after applying ``incoming``: per key, the document of the latest row wins.

    ``stored`` rows carry the order columns of the write that produced them, so
    replaying a batch that is already applied changes nothing.
    """
    cols = [document, *order]
    rows = incoming.select(*keys, *cols)
    if stored is not None:
        rows = stored.select(*keys, *cols).unionByName(rows)
    return latest_by_key(rows, keys, cols, order)


def format_log_line(key: Column, value: Column, partition: Column, offset: Column) -> Column:
    """A consumer's log text for one record; null key or value prints as ``null``."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))
    return F.concat(
        F.lit("Key:"), text(key), F.lit("\nValue:"), text(value),
        F.lit("\nPartition:"), text(partition), F.lit("\nOffset:"), text(offset), F.lit("\n"),
    )


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Append key/value records to a Kafka topic (batch); a null key is allowed."""
    writer = records.select(F.col("key").cast("string"), F.col("value").cast("string")).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_new_version(table: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table to a new location that must not exist yet.

    Used for compaction and upserts on plain files: readers switch to the new
    location once it is complete, and a failed run leaves the old one intact.
    """
    writer = table.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
