"""Continuous queries that keep a table in a store and go on from it batch by batch.

Where a key's result depends on all of its earlier records, a batch is first
reduced with the same operators as a whole topic, which spread a busy key over
tasks, and only then joined with what the store holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from keyledger.operators.fold import Fold, Merge, fold_by_key, merge_in_order
from keyledger.plans import bank, bulk, posts
from keyledger.session import run_dir, stored
from keyledger.sources.sinks import write_batch_once
from keyledger.sources.store import KeyedStore
from keyledger.sources.topics import read_stream
from keyledger.streaming.runner import batch_writer, drain_all


def fold_job(records: DataFrame, out_root: str, keys: list[str], acc_schema: str, zero: dict, fold: Fold, merge: Merge,
             name: str = "fold", bucket_seconds: int = 60, buckets: int = 64) -> list[DataStreamWriter]:
    """A caller's ordered fold over a stream: each batch's changed accumulators as a changelog.

    A key's new records are folded in time buckets by several tasks, merged in
    order, and then merged with the accumulator of the batches before.
    """
    key_types = ", ".join(f"{k} {records.schema[k].dataType.simpleString()}" for k in keys)
    store = KeyedStore(f"{out_root.rstrip('/')}/{name}/state", tuple(keys), f"{key_types}, {acc_schema}", buckets)
    changelog = f"{out_root.rstrip('/')}/{name}/changelog"

    def joined(before: DataFrame, new: DataFrame) -> DataFrame:
        both = before.withColumn("__turn", F.lit(0)).unionByName(new.withColumn("__turn", F.lit(1)))
        return merge_in_order(both, keys, acc_schema, zero, merge, "__turn")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = stored(fold_by_key(batch, keys, acc_schema, zero, fold, merge, bucket_seconds=bucket_seconds), "folded-batch")
        store.apply(new, batch_id, joined)
        changed = store.read(batch.sparkSession, batch_id + 1, store.touched(new))
        write_batch_once(changed.join(new.select(*keys), keys, "left_semi"), f"{changelog}/batch_id={batch_id}")

    return [batch_writer(records, name, out_root, write, output_mode="append")]


def balance_fold_job(spark: SparkSession, source_root: str, out_root: str, name: str = "balance_fold",
                     files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """The balance state as a streaming fold of the accepted transactions, as a caller would write it."""
    records = read_stream(spark, source_root, bank.TABLE, max_files_per_trigger=files_per_batch)
    accepted = bank.accepted_transactions(records).select(
        "customerId", "customerName", "amount", "transactionTimestamp", "timestamp", "partition", "offset")
    return fold_job(accepted, out_root, ["customerId"], bank.BALANCE_ACCUMULATOR, bank.BALANCE_ZERO, bank.fold_balance,
                    bank.merge_balance, name)


def balance_history_job(spark: SparkSession, source_root: str, out_root: str, name: str = "balance_history",
                        files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """One record for each accepted transaction: the customer's state right after it.

    Records count in order within a batch, and batches in the order they arrive.
    """
    records = read_stream(spark, source_root, bank.TABLE, max_files_per_trigger=files_per_batch)
    out = f"{out_root.rstrip('/')}/{name}"
    store = KeyedStore(f"{out}/totals", ("customerId",), bank.TOTALS)

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = stored(bank.accepted_transactions(batch), "accepted-transactions")
        new = accepted.select("customerId", F.lit(1).cast("long").alias("count"), F.col("amount").alias("balance"),
                              "transactionTimestamp").transform(bank.merge_totals)
        before = store.read(batch.sparkSession, batch_id, store.touched(new))
        write_batch_once(bank.continued_history(accepted, before), f"{out}/topic/batch_id={batch_id}")
        store.apply(new, batch_id, lambda held, own: bank.merge_totals(held.unionByName(own)))

    return [batch_writer(records, name, out_root, write, output_mode="append")]


def balance_history_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the balance history query over the topic and return the records it writes."""
    out = run_dir(spark, "balance_history_stream")
    drain_all(balance_history_job(spark, root, out))
    return spark.read.parquet(f"{out}/balance_history/topic").drop("batch_id")


def document_store(out_root: str, name: str = "stored_documents") -> KeyedStore:
    """The documents that ``stored_documents_job`` keeps, with their versions and write times."""
    return KeyedStore(f"{out_root.rstrip('/')}/{name}/documents", ("target", "doc_id"), bulk.DOCUMENTS)


def stored_documents_job(spark: SparkSession, source_root: str, out_root: str, name: str = "stored_documents",
                         files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Apply bulk requests to the stored documents, and report what became of each request.

    Outcomes are told against the documents that earlier batches stored: a
    version goes on counting, and a replayed batch reports and changes the same.
    """
    requests = read_stream(spark, source_root, bulk.TABLE, max_files_per_trigger=files_per_batch)
    store = document_store(out_root, name)
    outcomes = f"{out_root.rstrip('/')}/{name}/outcomes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch, "request-batch")
        new = stored(bulk.document_changes(batch), "document-changes")
        before = store.read(batch.sparkSession, batch_id, store.touched(new))
        write_batch_once(bulk.request_outcomes(batch, stored=before), f"{outcomes}/batch_id={batch_id}")
        store.apply(new, batch_id, lambda held, own: bulk.merge_versions(held.unionByName(own)))

    return [batch_writer(requests, name, out_root, write, output_mode="append")]


def purged_index(out_root: str, name: str = "purged_posts") -> KeyedStore:
    """The posts that ``purged_posts_job`` keeps by id, with a mark for each deleted one."""
    return KeyedStore(f"{out_root.rstrip('/')}/{name}/index", ("id",), posts.VERSIONS)


def purged_posts_job(spark: SparkSession, source_root: str, out_root: str, name: str = "purged_posts",
                     files_per_batch: int | None = None) -> list[DataStreamWriter]:
    """Index posts by id without those that delete notices name.

    A notice removes the document from the store and leaves a mark, so that
    versions of the post that arrive later are refused.
    """
    feed = read_stream(spark, source_root, posts.TABLE, max_files_per_trigger=files_per_batch)
    store = purged_index(out_root, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = stored(posts.merge_deletes(posts.versions_and_deletes(batch)), "post-versions")
        store.apply(new, batch_id, lambda held, own: posts.merge_deletes(held.unionByName(own)))

    return [batch_writer(feed, name, out_root, write, output_mode="append")]
