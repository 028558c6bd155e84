"""Changelogs rebuilt from what a query keeps in its checkpoint.

The state store records which keys each batch changed and to what.  If the folder
of a changelog is lost, wholly or in part, its batches are written again from
there, without reading the topic.  With the RocksDB state store this needs
``spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.time import not_before_epoch
from keyledger.sources.sinks import write_batch_once
from keyledger.sources.store import folder_numbers
from keyledger.streaming.runner import checkpoint_path


def word_count_columns() -> list[Column]:
    return [F.col("key.word"), F.col("value.count")]


def bank_balance_columns() -> list[Column]:
    """The balance job's changelog in terms of its aggregates' state."""
    return [F.col("key.customerId"), F.col("value.valueWithExtremumOrdering").alias("customerName"), F.col("value.count"),
            F.col("value.sum").alias("balance"), not_before_epoch(F.col("value.max")).alias("transactionTimestamp")]


def state_changes(spark: SparkSession, out_root: str, name: str, first_batch: int = 0) -> DataFrame:
    """Every change of the query's state: batch_id, change_type, key and value."""
    feed = spark.read.format("statestore").option("readChangeFeed", "true").option("changeStartBatchId", str(first_batch))
    return feed.load(checkpoint_path(out_root, name))


def restore_changelog(spark: SparkSession, out_root: str, name: str, columns: list[Column]) -> list[int]:
    """Write the batches that the query's changelog lacks, from its state; returns their numbers."""
    path = f"{out_root.rstrip('/')}/{name}/changelog"
    changes = state_changes(spark, out_root, name)
    known = {r[0] for r in changes.select("batch_id").distinct().collect()}
    missing = sorted(known - set(folder_numbers(spark, path, "batch_id")))
    for batch in missing:
        changed = changes.where((F.col("batch_id") == batch) & (F.col("change_type") == "update"))
        write_batch_once(changed.select(*columns), f"{path}/batch_id={batch}")
    return missing
