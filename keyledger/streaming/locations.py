"""Continuous queries over transactions and the changelog of the bank's customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from keyledger.plans import accounts, bank
from keyledger.sources.sinks import changelog_writer, write_batch_once
from keyledger.sources.topics import read_stream
from keyledger.streaming.asof import asof_stream
from keyledger.streaming.jobs import ensure_folder
from keyledger.streaming.runner import append_writer, batch_writer

LOCATED = """partition int, offset long, customerId string, customerName string, amount long,
             transactionTimestamp timestamp, timestamp timestamp, customerLocation string"""


def transactions_with_customer_job(spark: SparkSession, source_root: str, out_root: str,
                                   name: str = "transactions_with_customer", files_per_batch: int | None = None,
                                   lateness: str = "1 day") -> list[DataStreamWriter]:
    """Add to each accepted transaction the location its customer had when it arrived.

    Both topics are read as streams.  A transaction is written once the newest
    record of either is ``lateness`` past it; ``tick`` lets the last ones go when
    both topics are quiet.
    """
    transactions = bank.accepted_transactions(
        read_stream(spark, source_root, bank.TABLE, max_files_per_trigger=files_per_batch)).select(*accounts.FACTS)
    changes = accounts.moves(read_stream(spark, source_root, accounts.CHANGES, max_files_per_trigger=files_per_batch))
    ticks = f"{out_root.rstrip('/')}/{name}/ticks"
    ensure_folder(spark, ticks)
    located = asof_stream(transactions, changes, "customerId", "customerLocation", lateness,
                          spark.readStream.schema("timestamp timestamp").parquet(ticks))
    return [append_writer(located, name, f"{out_root.rstrip('/')}/{name}/topic", out_root)]


def tick(spark: SparkSession, out_root: str, now: datetime, name: str = "transactions_with_customer") -> None:
    """Tell the job that both of its topics are complete up to ``now``, less the lateness bound."""
    row = spark.createDataFrame([(now,)], "timestamp timestamp").coalesce(1)
    row.write.mode("append").parquet(f"{out_root.rstrip('/')}/{name}/ticks")


def location_balances_job(spark: SparkSession, source_root: str, out_root: str, name: str = "location_balances",
                          located: str = "transactions_with_customer") -> list[DataStreamWriter]:
    """Totals per location from the topic that ``transactions_with_customer_job`` writes below ``out_root``.

    Each batch appends the changed totals to a changelog, and to a topic as
    key/value records.  ``source_root`` is not read.
    """
    topic, out = f"{out_root.rstrip('/')}/{located}/topic", f"{out_root.rstrip('/')}/{name}"
    ensure_folder(spark, topic)
    totals = accounts.totals_by_location(spark.readStream.schema(LOCATED).parquet(topic))
    write_changes = changelog_writer(f"{out}/changelog")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id)
        written = batch.sparkSession.read.schema(batch.schema).parquet(f"{out}/changelog/batch_id={batch_id}")
        write_batch_once(accounts.location_records(written), f"{out}/topic/batch_id={batch_id}")

    return [batch_writer(totals, name, out_root, write)]
