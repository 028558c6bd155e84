"""Streaming forms: stream equals batch over several micro-batches, restarts, and sink failures."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyledger.plans import bank, colors, customers, profiles, words
from keyledger.streaming import jobs as SJ
from keyledger.streaming.runner import drain
from tests.conftest import scale_dir
from tests.oracle import spark_rows
from tests.staging import stage_in_parts

TABLES = ["text_lines", "bank_transactions", "color_votes", "user_profiles", "post_feed", "country_changes"]


@pytest.fixture(scope="module")
def staged(spark):
    root = tempfile.mkdtemp(prefix="keyledger-stage-")
    for table in TABLES:
        stage_in_parts(spark, scale_dir("odd"), table, root, 3)
    return root


def same(a, b) -> bool:
    return spark_rows(a)[1] == spark_rows(b)[1]


def run(writers):
    for w in writers:
        drain(w, 300)


def test_word_count_stream_equals_batch(spark, staged, scratch):
    run(SJ.word_count_job(spark, staged, scratch, files_per_batch=1))
    log = SJ.read_changelog(spark, f"{scratch}/word_count/changelog")
    assert log.select("batch_id").distinct().count() == 3
    current = SJ.current_from_changelog(spark, f"{scratch}/word_count/changelog", ["word"]).select("word", "count")
    assert same(current, words.word_count(spark, scale_dir("odd")))


def test_balance_stream_equals_batch_and_quarantines(spark, staged, scratch):
    run(SJ.bank_balance_job(spark, staged, scratch, files_per_batch=1))
    current = SJ.current_from_changelog(spark, f"{scratch}/bank_balance/changelog", ["customerId"]).select(
        "customerId", "customerName", "count", "balance", "transactionTimestamp")
    assert same(current, bank.bank_balance(spark, scale_dir("odd")))
    rejects = spark.read.parquet(f"{scratch}/bank_balance/rejects")
    assert same(rejects, bank.bank_transaction_rejects(spark, scale_dir("odd")))


def test_colour_counts_stream_through_the_cleaned_topic(spark, staged, scratch):
    run(SJ.favorite_color_clean_job(spark, staged, scratch, files_per_batch=1))
    run(SJ.favorite_color_count_job(spark, scratch, files_per_batch=1))
    current = SJ.current_from_changelog(spark, f"{scratch}/favorite_color/color_counts", ["color"]).select(
        "color", "count")
    assert same(current, colors.favorite_color_counts(spark, scale_dir("odd")))


def test_seen_once_first_seen_and_changes_streams(spark, staged, scratch):
    run(SJ.seen_once_job(spark, staged, scratch, files_per_batch=1))
    run(SJ.first_seen_job(spark, staged, scratch, files_per_batch=1))
    run(SJ.once_changes_job(spark, staged, scratch, files_per_batch=1))
    odd = scale_dir("odd")
    assert same(SJ.read_seen_once(spark, f"{scratch}/distinct_country_codes/changelog"),
                profiles.distinct_country_codes(spark, odd))
    assert same(spark.read.parquet(f"{scratch}/first_seen_distinct/topic"), profiles.first_seen_distinct(spark, odd))
    assert same(spark.read.parquet(f"{scratch}/country_code_once_changes/topic"),
                profiles.country_code_once_changes(spark, odd))


def test_asof_stream_returns_every_profile_as_the_batch_job_does(spark, staged, scratch):
    run(SJ.profiles_asof_job(spark, staged, scratch, lateness_seconds=6 * 3600, files_per_batch=1))
    want = profiles.profiles_with_country_asof(spark, scale_dir("odd"))
    assert same(SJ.read_asof_output(spark, staged, scratch), want)
    written = spark.read.parquet(f"{scratch}/profiles_with_country_asof/topic")
    assert written.where("settled").count() > 0.9 * want.count()


def test_restart_resumes_without_repeating_output(spark, staged, scratch):
    run(SJ.profile_descriptions_job(spark, staged, scratch, files_per_batch=1))
    first = spark.read.parquet(f"{scratch}/profile_descriptions/topic").count()
    run(SJ.profile_descriptions_job(spark, staged, scratch, files_per_batch=1))
    assert spark.read.parquet(f"{scratch}/profile_descriptions/topic").count() == first
    assert same(spark.read.parquet(f"{scratch}/profile_descriptions/topic"),
                profiles.profile_descriptions(spark, scale_dir("odd")))


def test_stateful_stream_resumes_when_new_files_arrive(spark, staged, scratch):
    source = f"{scratch}/source"
    folder = f"{source}/text_lines.parquet"
    os.makedirs(folder)
    parts = sorted(glob.glob(f"{staged}/text_lines.parquet/part-*.parquet"))
    for part in parts[:2]:
        target = f"{folder}/{os.path.basename(part)}"
        os.link(part, target)
        stamp = os.stat(part).st_mtime
        os.utime(target, (stamp, stamp))
    run(SJ.word_count_job(spark, source, scratch))
    last = parts[2]
    target = f"{folder}/{os.path.basename(last)}"
    os.link(last, target)
    os.utime(target, (os.stat(last).st_mtime, os.stat(last).st_mtime))
    run(SJ.word_count_job(spark, source, scratch))
    log = SJ.read_changelog(spark, f"{scratch}/word_count/changelog")
    assert log.select("batch_id").distinct().count() == 2
    current = SJ.current_from_changelog(spark, f"{scratch}/word_count/changelog", ["word"]).select("word", "count")
    assert same(current, words.word_count(spark, scale_dir("odd")))


def test_country_table_stream_applies_deletes(spark, staged, scratch):
    run(SJ.latest_table_job(spark, staged, scratch, "country_changes", ["countrycode"], "countryname",
                            order=("timestamp", "offset"), files_per_batch=1))
    current = SJ.read_latest_table(spark, f"{scratch}/country_changes_latest/changelog", ["countrycode"], "countryname")
    assert same(current, profiles.country_table(spark, scale_dir("odd")))


def test_two_stage_jobs_run_as_concurrent_queries(spark, staged, scratch):
    from keyledger.streaming.runner import start

    queries = [start(w, "1 second") for w in SJ.favorite_color_job(spark, staged, scratch, files_per_batch=1)]
    try:
        for _ in range(3):
            for q in queries:
                q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    current = SJ.current_from_changelog(spark, f"{scratch}/favorite_color/color_counts", ["color"]).select(
        "color", "count")
    assert same(current, colors.favorite_color_counts(spark, scale_dir("odd")))


def test_stream_source_returns_the_whole_topic(spark):
    got = SJ.stream_source(spark, scale_dir("sf0.001"))
    want = spark.read.parquet(f"{scale_dir('sf0.001')}/post_feed.parquet")
    assert same(got, want)


def test_rekeyed_topic_keeps_each_customers_order(spark, staged, scratch):
    run(SJ.rekey_transactions_job(spark, staged, scratch, files_per_batch=1))
    topic = f"{scratch}/rekey_transactions/topic"
    written = spark.read.parquet(topic)
    assert same(written.select("key", "value", "partition", "offset"), bank.rekey_transactions(spark, scale_dir("odd")))
    assert written.groupBy("key").agg(F.countDistinct("key_partition").alias("n")).where("n > 1").count() == 0
    for folder in glob.glob(f"{topic}/batch_id=*/key_partition=*"):
        rows = [r for file in sorted(glob.glob(f"{folder}/part-*")) for r in
                pq.read_table(file, columns=["partition", "offset"]).to_pylist()]
        positions = [(r["partition"], r["offset"]) for r in rows]
        assert positions == sorted(positions)


def test_customer_records_are_split_into_topic_and_dead_letters(spark, scratch):
    odd = scale_dir("odd")
    run(SJ.customer_records_job(spark, odd, scratch))
    assert same(spark.read.parquet(f"{scratch}/customer_records/topic"), customers.upgrade_customer_records(spark, odd))
    assert same(spark.read.parquet(f"{scratch}/customer_records/rejects"), customers.customer_record_rejects(spark, odd))


def late_second_file(spark, root, table, rows, schema):
    """Two files of a topic, one row each; the second row has the earlier time."""
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        yield i


def test_late_votes_and_profiles_count_in_later_batches(spark, scratch):
    early, late = datetime(2026, 3, 2, 9), datetime(2026, 3, 2, 10)
    votes = [(None, "ann,red", "votes", 0, 1, late), (None, "ann,blue", "votes", 0, 2, early)]
    schema = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
    for _ in late_second_file(spark, scratch, "color_votes", votes, schema):
        run(SJ.favorite_color_clean_job(spark, scratch, scratch))
        run(SJ.favorite_color_count_job(spark, scratch))
    counts = SJ.current_from_changelog(spark, f"{scratch}/favorite_color/color_counts", ["color"])
    assert {r["color"]: r["count"] for r in counts.collect()} == {"red": 1, "blue": 0}

    profile = "firstname string, lastname string, countrycode string, rating double, partition int, offset long, timestamp timestamp"
    seen = [("Ann", "Lee", "NZ", 3.0, 0, 1, late), ("Bo", "Ray", "NZ", 3.0, 0, 2, early)]
    for _ in late_second_file(spark, scratch, "user_profiles", seen, profile):
        run(SJ.once_changes_job(spark, scratch, scratch))
    changes = spark.read.parquet(f"{scratch}/country_code_once_changes/topic")
    assert sorted((r["offset"], r["in_result"]) for r in changes.collect()) == [(1, True), (2, False)]


def test_stream_results_by_batch_agree_with_the_batch_jobs(spark):
    root = scale_dir("sf0.001")
    assert same(SJ.balance_topic_records(spark, root).drop("batch_id"), bank.balance_json_records(spark, root))
    assert same(SJ.color_count_changelog_stream(spark, root).drop("batch_id"), colors.favorite_color_counts(spark, root))
