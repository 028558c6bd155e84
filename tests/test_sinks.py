"""Sinks and the remaining streaming pieces: upserts, compaction, state, SQL over streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyledger.operators.custom import flat_map_columns
from keyledger.plans import bank, bulk, drivers, profiles, topics
from keyledger.sources.sinks import append_with_report, save_bucketed, write_keyed_topic, write_new_version
from keyledger.streaming import jobs as SJ
from keyledger.streaming import restore
from keyledger.streaming.runner import drain
from tests.conftest import scale_dir
from tests.oracle import spark_rows


def same(a, b) -> bool:
    return spark_rows(a)[1] == spark_rows(b)[1]


def test_bulk_requests_applied_twice_give_the_same_documents(spark, scratch):
    root = scale_dir("odd")
    requests = spark.read.parquet(f"{root}/bulk_requests.parquet")
    bulk.apply_requests(requests, None, f"{scratch}/v1")
    first = spark.read.parquet(f"{scratch}/v1")
    bulk.apply_requests(requests, first, f"{scratch}/v2")
    second = spark.read.parquet(f"{scratch}/v2")
    want = bulk.routed_bulk_upsert(spark, root)
    assert same(first.select("target", "doc_id", "body"), want)
    assert same(second.select("target", "doc_id", "body"), want)
    assert any(name.startswith("target=") for name in os.listdir(f"{scratch}/v1"))


def test_compacted_topic_written_to_a_new_location(spark, scratch):
    compacted = drivers.compact_changelog(spark, scale_dir("odd"))
    write_new_version(compacted, f"{scratch}/compacted")
    back = spark.read.parquet(f"{scratch}/compacted")
    assert same(back.select(*compacted.columns), compacted)


def test_rekeyed_records_land_together(spark, scratch):
    rekeyed = bank.rekey_transactions(spark, scale_dir("odd"))
    write_keyed_topic(rekeyed, f"{scratch}/rekeyed", partitions=4)
    back = spark.read.parquet(f"{scratch}/rekeyed")
    per_key = back.groupBy("key").agg(F.countDistinct("key_partition").alias("n"))
    assert per_key.where(F.col("n") > 1).count() == 0
    assert back.count() == rekeyed.count()


def test_balance_state_is_kept_under_the_query_name(spark, scratch):
    for writer in SJ.bank_balance_job(spark, scale_dir("sf0.001"), scratch):
        drain(writer, 300)
    state = SJ.read_state(spark, scratch, "bank_balance")
    assert state.count() == bank.bank_balance(spark, scale_dir("sf0.001")).count()


def test_sql_over_a_streaming_view_matches_the_batch_job(spark, scratch):
    for writer in SJ.profile_descriptions_sql_job(spark, scale_dir("odd"), scratch):
        drain(writer, 300)
    got = spark.read.parquet(f"{scratch}/profile_descriptions_sql/topic")
    assert same(got, profiles.profile_descriptions(spark, scale_dir("odd")))


def test_console_log_lines(spark, scratch):
    (writer,) = SJ.record_log_job(spark, scale_dir("sf0.001"), scratch)
    query = drain(writer, 300)
    printed = sum(p["numInputRows"] for p in query.recentProgress)
    assert printed == spark.read.parquet(f"{scale_dir('sf0.001')}/bank_transactions.parquet").count()


def test_lines_land_as_keyless_records_in_line_order(spark, scratch):
    from keyledger.plans import words
    for writer in SJ.line_ingest_job(spark, scale_dir("odd"), scratch):
        drain(writer, 300)
    landed = spark.read.parquet(f"{scratch}/line_records/topic")
    assert same(landed.select("key", "value", "partition", "offset"), words.line_records(spark, scale_dir("odd")))


def test_typed_driver_stream_is_a_view_keyed_by_driver(spark, scratch):
    SJ.register_driver_stream(spark, scale_dir("odd"), view="driver_locations_test")
    query = spark.sql("SELECT key, driverId, city, partition, offset FROM driver_locations_test")
    from keyledger.streaming.runner import append_writer
    drain(append_writer(query, "driver_view", f"{scratch}/drivers", scratch), 300)
    got = spark.read.parquet(f"{scratch}/drivers")
    want = drivers.driver_locations_typed(spark, scale_dir("odd")).select(
        F.col("driverId").cast("string").alias("key"), "driverId", "city", "partition", "offset")
    assert same(got, want)


def test_command_line_runs_a_job(spark, scratch):
    from keyledger import cli

    assert "bank_balance" in cli.available_jobs() and "stream_source" in cli.available_jobs()
    assert cli.main(["word_count", scale_dir("odd"), f"{scratch}/wc"]) == 0
    from keyledger.plans import words
    assert same(spark.read.parquet(f"{scratch}/wc"), words.word_count(spark, scale_dir("odd")))


def test_command_line_runs_a_named_continuous_query(spark, scratch):
    from keyledger import cli
    from keyledger.plans import words

    assert "word_count" in cli.streaming_jobs() and "bank_balance" in cli.streaming_jobs()
    assert cli.main(["--stream", "--once", "word_count", scale_dir("odd"), scratch]) == 0
    current = SJ.current_from_changelog(spark, f"{scratch}/word_count/changelog", ["word"]).select("word", "count")
    assert same(current, words.word_count(spark, scale_dir("odd")))


def test_batch_folders_are_written_once_and_never_deleted(spark, scratch):
    import pytest

    from keyledger.sources.sinks import write_batch_once

    df = spark.range(5)
    assert write_batch_once(df, f"{scratch}/b0") is True
    assert write_batch_once(spark.range(50), f"{scratch}/b0") is False
    assert spark.read.parquet(f"{scratch}/b0").count() == 5
    os.makedirs(f"{scratch}/b1")
    assert write_batch_once(df, f"{scratch}/b1") is True
    assert spark.read.parquet(f"{scratch}/b1").count() == 5
    os.makedirs(f"{scratch}/b2")
    with open(f"{scratch}/b2/part-00000.parquet", "wb") as handle:
        handle.write(b"partial")
    with pytest.raises(RuntimeError):
        write_batch_once(df, f"{scratch}/b2")
    assert os.path.exists(f"{scratch}/b2/part-00000.parquet")


def test_report_of_a_write_equals_the_topic_read_back(spark, scratch):
    root = scale_dir("odd")
    records = spark.read.parquet(f"{root}/post_feed.parquet")
    count = records.agg(F.max("partition")).first()[0] + 1
    report = append_with_report(records, f"{scratch}/topic", count + 2)
    assert same(report, topics.delivery_summary(records))
    assert spark.read.parquet(f"{scratch}/topic").count() == records.count()
    assert append_with_report(records.limit(0), f"{scratch}/none", count).count() == 0
    with pytest.raises(Exception, match="unknown partition"):
        append_with_report(records, f"{scratch}/other", 0)


def test_balances_of_a_bucketed_table_need_no_shuffle(spark, scratch):
    accepted = bank.accepted_transactions(spark.read.parquet(f"{scale_dir('odd')}/bank_transactions.parquet"))
    table = save_bucketed(accepted, "accepted_by_customer", f"{scratch}/accepted", ["customerId"], 4)
    balances = bank.balances(table)
    assert "Exchange" not in balances._jdf.queryExecution().executedPlan().toString()
    assert same(balances, bank.bank_balance(spark, scale_dir("odd")))
    spark.sql("DROP TABLE accepted_by_customer")


def test_function_with_several_output_columns(spark):
    rows = [("k", "a bb", 0, 0), ("k", None, 0, 1), (None, "", 0, 2), ("k", "ccc", 0, 3)]
    records = spark.createDataFrame(rows, "key string, value string, partition int, offset long")
    sized = flat_map_columns(records, lambda v: ((w, len(w)) for w in (v or "").split()), "word string, size int", "sized_words")
    expected = [("k", 0, 0, "a", 1), ("k", 0, 0, "bb", 2), ("k", 0, 3, "ccc", 3)]
    assert sorted(tuple(r) for r in sized.collect()) == expected
    found = spark.sql("SELECT key, partition, offset, t.* FROM {records}, LATERAL sized_words(value) t", records=records)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_a_lost_changelog_is_rebuilt_from_the_state(spark, scratch):
    for part in (0, 1):
        for table in ("text_lines", "bank_transactions"):
            rows = spark.read.parquet(f"{scale_dir('sf0.001')}/{table}.parquet").where(F.col("offset") % 2 == part)
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/source/{table}.parquet")
        for writer in (*SJ.word_count_job(spark, f"{scratch}/source", scratch), *SJ.bank_balance_job(spark, f"{scratch}/source", scratch)):
            drain(writer, 300)
    for name, columns in (("word_count", restore.word_count_columns()), ("bank_balance", restore.bank_balance_columns())):
        written = spark_rows(SJ.read_changelog(spark, f"{scratch}/{name}/changelog"))
        os.rename(f"{scratch}/{name}/changelog", f"{scratch}/{name}/lost")
        assert restore.restore_changelog(spark, scratch, name, columns) == [0, 1]
        assert spark_rows(SJ.read_changelog(spark, f"{scratch}/{name}/changelog")) == written
        assert restore.restore_changelog(spark, scratch, name, columns) == []
