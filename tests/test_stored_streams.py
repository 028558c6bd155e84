"""Continuous queries that go on from a store or from two streams: equal to the batch jobs over several batches."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger import session
from keyledger.plans import accounts, bank, bulk, customers
from keyledger.sources.store import KeyedStore
from keyledger.streaming import jobs as SJ
from keyledger.streaming import locations, stored
from keyledger.streaming.runner import drain
from tests.conftest import scale_dir
from tests.oracle import spark_rows
from tests.staging import stage_in_parts


@pytest.fixture(scope="module")
def staged(spark):
    root = tempfile.mkdtemp(prefix="keyledger-stage-")
    for table in ("bank_transactions", "bulk_requests", "customer_changes", "post_feed"):
        stage_in_parts(spark, scale_dir("odd"), table, root, 3)
    return root


@pytest.fixture()
def key_state(spark):
    """The state store that several kinds of state for each key need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    yield
    spark.conf.set(name, before)


def same(a, b) -> bool:
    return spark_rows(a)[1] == spark_rows(b)[1]


def run(writers):
    for writer in writers:
        drain(writer, 600)


def totals(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("k").agg(F.sum("n").alias("n"))


def test_store_rewrites_only_touched_buckets_and_ignores_replays(spark, scratch):
    store = KeyedStore(f"{scratch}/store", ("k",), "k string, n long", buckets=16)
    assert store.read(spark).collect() == []
    many = spark.createDataFrame([(f"k{i}", 1) for i in range(200)], store.schema)
    one = spark.createDataFrame([("k7", 5)], store.schema)
    store.apply(many, 0, totals)
    store.apply(one, 1, totals)
    assert len(glob.glob(f"{scratch}/store/rows/batch_id=0/bucket=*")) == 16
    assert len(glob.glob(f"{scratch}/store/rows/batch_id=1/bucket=*")) == 1
    expected = {f"k{i}": 1 for i in range(200)} | {"k7": 6}
    for _ in range(2):
        assert {r["k"]: r["n"] for r in store.read(spark).collect()} == expected
        store.apply(one, 1, totals)
    assert {r["n"] for r in store.read(spark, before=1).collect()} == {1}
    store.apply(many.limit(0), 2, totals)
    assert store.read(spark).count() == 200
    store.apply(one, 3, lambda held, new: held.join(new, "k", "left_anti"))  # a merge may also remove rows
    assert store.read(spark).where("k = 'k7'").count() == 0 and store.read(spark).count() == 199


def test_stored_documents_count_versions_across_batches(spark, staged, scratch):
    run(stored.stored_documents_job(spark, staged, scratch, files_per_batch=1))
    requests = spark.read.parquet(f"{staged}/bulk_requests.parquet")
    documents = stored.document_store(scratch).read(spark)
    assert same(documents, bulk.document_changes(requests))
    assert same(documents.select("target", "doc_id", "body"), bulk.routed_bulk_upsert(spark, staged))
    outcomes = spark.read.parquet(f"{scratch}/stored_documents/outcomes")
    assert outcomes.select("batch_id").distinct().count() == 3 and outcomes.count() == requests.count()
    per_document = outcomes.where("status <> 'failed'").groupBy("target", "doc_id").agg(
        F.sort_array(F.collect_list("version")).alias("versions"), F.sum((F.col("status") == "created").cast("int")).alias("created"))
    assert per_document.where("versions <> sequence(1l, cast(size(versions) as long)) or created <> 1").count() == 0


def test_a_failure_between_two_writes_of_a_batch_changes_nothing(spark, staged, scratch, monkeypatch):
    apply = KeyedStore.apply
    for stage in ("before", "after"):
        def failing(store, incoming, batch_id, merge):
            if stage == "after":
                apply(store, incoming, batch_id, merge)
            raise RuntimeError("made-up failure")

        monkeypatch.setattr(KeyedStore, "apply", failing)
        with pytest.raises(Exception, match="made-up failure"):
            run(stored.stored_documents_job(spark, staged, scratch, files_per_batch=1))
    monkeypatch.setattr(KeyedStore, "apply", apply)
    run(stored.stored_documents_job(spark, staged, scratch, files_per_batch=1))
    requests = spark.read.parquet(f"{staged}/bulk_requests.parquet")
    assert same(stored.document_store(scratch).read(spark), bulk.document_changes(requests))
    assert spark.read.parquet(f"{scratch}/stored_documents/outcomes").count() == requests.count()


def test_folded_balances_go_on_from_the_store(spark, staged, scratch):
    run(stored.balance_fold_job(spark, staged, scratch, files_per_batch=1))
    log = SJ.read_changelog(spark, f"{scratch}/balance_fold/changelog")
    assert log.select("batch_id").distinct().count() == 3
    current = SJ.current_from_changelog(spark, f"{scratch}/balance_fold/changelog", ["customerId"])
    latest = F.greatest("transactionTimestamp", F.timestamp_seconds(F.lit(0))).alias("transactionTimestamp")
    want = bank.bank_balance(spark, staged).select("customerId", "count", "balance", "transactionTimestamp")
    assert same(current.select("customerId", "count", "balance", latest), want)


def test_balance_history_goes_on_across_batches(spark, scratch):
    """Files cut by time, so that arrival and record order agree."""
    rows = spark.read.parquet(scale_dir("odd") + "/bank_transactions.parquet")
    cuts = rows.selectExpr("percentile_approx(timestamp, array(0.3, 0.7)) as cut").first()["cut"]
    parts = [F.col("timestamp") < cuts[0], (F.col("timestamp") >= cuts[0]) & (F.col("timestamp") < cuts[1]), F.col("timestamp") >= cuts[1]]
    for part in parts:
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/source/bank_transactions.parquet")
        run(stored.balance_history_job(spark, f"{scratch}/source", scratch))
    written = spark.read.parquet(f"{scratch}/balance_history/topic")
    assert written.select("batch_id").distinct().count() == 3
    assert same(written.drop("batch_id"), bank.balance_history(spark, scale_dir("odd")))


def test_batches_leave_no_intermediate_tables(spark, staged, scratch, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda _: f"{scratch}/shared")
    run(stored.stored_documents_job(spark, staged, scratch, files_per_batch=2))
    assert os.path.isdir(f"{scratch}/shared") and not glob.glob(f"{scratch}/shared/*/*")
    kept = session.stored(spark.range(3), "kept")
    with pytest.raises(RuntimeError), session.temporary_tables(spark):
        with session.temporary_tables(spark):
            session.stored(spark.range(3), "inner")
        session.stored(spark.range(3), "outer")
        raise RuntimeError("made-up failure")
    assert kept.count() == 3 and len(glob.glob(f"{scratch}/shared/*/*")) == 1


def test_two_streams_join_as_of_each_transaction(spark, key_state, staged, scratch):
    topic = f"{scratch}/transactions_with_customer/topic"
    want = accounts.transactions_with_customer(spark, staged)
    run(locations.transactions_with_customer_job(spark, staged, scratch, files_per_batch=1))
    first = spark.read.parquet(topic)
    assert 0.8 * want.count() < first.count() < want.count()  # the last day still waits
    assert first.select(*want.columns).exceptAll(want).count() == 0
    locations.tick(spark, scratch, datetime(2027, 1, 1))
    run(locations.transactions_with_customer_job(spark, staged, scratch, files_per_batch=1))
    assert same(spark.read.parquet(topic).select(*want.columns), want)
    run(locations.location_balances_job(spark, staged, scratch))
    current = SJ.current_from_changelog(spark, f"{scratch}/location_balances/changelog", ["customerLocation"])
    balances = accounts.location_balances(spark, staged)
    assert same(current.select(*balances.columns), balances)
    assert spark.read.parquet(f"{scratch}/location_balances/topic").select("key").distinct().count() == balances.count()


def test_a_quiet_changelog_holds_no_transaction_back(spark, key_state, scratch):
    """Customer changes stop on the first day; transactions go on.  All records are made up."""
    def at(day: int, hour: int = 0) -> datetime:
        return datetime(2026, 3, day, hour)

    changes = [("ann", "Ann", "Oslo", 0, 1, at(2)), ("ann", "Ann", "Bergen", 0, 2, at(2, 6)), ("bo", None, "Rome", 0, 3, at(2, 7))]
    spark.createDataFrame(changes, "customerId string, customerName string, customerLocation string, partition int, "
                          "offset long, timestamp timestamp").write.parquet(f"{scratch}/customer_changes.parquet")
    value = '{{"customerId":"{}","customerName":"x","amount":9007199254740993,"transactionTimestamp":"2026-03-02 00:00:00 UTC"}}'
    rows = [("ann", at(2, 1)), ("ann", at(2, 6)), ("bo", at(2, 9)), ("cy", at(3)), ("ann", at(9)), ("bo", at(12))]
    records = [(None, value.format(who), "bank", 0, i, when) for i, (who, when) in enumerate(rows)]
    schema = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
    for part in (records[:3], records[3:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/bank_transactions.parquet")
        run(locations.transactions_with_customer_job(spark, scratch, scratch))
    found = spark.read.parquet(f"{scratch}/transactions_with_customer/topic").orderBy("offset").collect()
    assert [(r["offset"], r["customerLocation"]) for r in found] == [
        (0, "Oslo"), (1, "Bergen"), (2, None), (3, None), (4, "Bergen")]
    assert {r["amount"] for r in found} == {9007199254740993}


def test_a_post_after_its_delete_notice_is_refused(spark, scratch):
    """One file for each record, all made up."""
    values = ['{"id_str":"7","text":"a"}', '{"delete":{"status":{"id_str":"7"}}}', '{"id_str":"7","text":"b"}', '{"id_str":"8"}']
    schema = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
    for i, value in enumerate(values):
        record = spark.createDataFrame([(None, value, "t", 0, i, datetime(2026, 3, 2 + i))], schema)
        record.write.mode("append").parquet(f"{scratch}/post_feed.parquet")
        run(stored.purged_posts_job(spark, scratch, scratch))
        kept = [r["id"] for r in stored.purged_index(scratch).read(spark).where("not deleted").collect()]
        assert kept == [["7"], [], [], ["8"]][i]


def test_version_one_records_are_split_into_topic_and_dead_letters(spark, scratch):
    odd = scale_dir("odd")
    run(SJ.customer_v1_records_job(spark, odd, scratch))
    assert same(spark.read.parquet(f"{scratch}/customer_v1_records/topic"), customers.conform_customer_v1(spark, odd))
    assert same(spark.read.parquet(f"{scratch}/customer_v1_records/rejects"), customers.customer_v1_rejects(spark, odd))


def test_an_empty_topic_has_an_empty_index(spark, scratch):
    path = f"{scratch}/index_posts/index"
    assert SJ.read_index(spark, path).collect() == [] and SJ.compact_index(spark, path).collect() == []


def test_text_files_are_followed_line_by_line(spark, scratch):
    """Made-up files, the second much longer than the parts that Spark reads it in."""
    files = {"a.txt": "one\r\n\n  two \n\u2028three", "b.txt": "".join(f"line {i} \t\n" for i in range(5000)), "c.txt": ""}
    os.makedirs(f"{scratch}/in/sub")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for name, text in files.items():
            with open(f"{scratch}/in/sub/{name}", "w", encoding="utf-8", newline="") as file:
                file.write(text)
            run(SJ.text_files_job(spark, f"{scratch}/in", scratch))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    found = spark.read.parquet(f"{scratch}/text_files/topic").orderBy("file", "line").collect()
    expected = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n")) if text]
    assert [(r["file"].rsplit("/", 1)[1], r["line"], r["value"]) for r in found] == expected
    assert {r["key"] for r in found} == {None}
