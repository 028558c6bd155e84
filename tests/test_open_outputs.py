"""Jobs without a SQL statement, checked against exact counts, plain Python or another job."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from keyledger.plans import bank, colors, words
from keyledger.streaming import jobs as SJ
from tests.conftest import scale_dir
from tests.oracle import spark_rows


def test_record_ids_are_unique_and_stable(spark):
    root = scale_dir("odd")
    first = bank.record_ids(spark, root)
    assert first.where(F.col("record_id").isNull()).count() == 0
    assert first.select("record_id").distinct().count() == first.count()
    assert spark_rows(first)[1] == spark_rows(bank.record_ids(spark, root))[1]


def test_distinct_word_estimate_is_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        root = scale_dir(scale)
        exact = words.word_count(spark, root).count()
        estimate = words.approx_distinct_words(spark, root).first()["distinct_words"]
        assert abs(estimate - exact) <= 0.05 * exact, (scale, estimate, exact)


def test_scalar_map_matches_plain_python(spark):
    root = scale_dir("odd")
    got = sorted(spark_rows(colors.custom_scalar_map(spark, root))[1], key=lambda r: (r[2], r[3]))
    table = duckdb.connect().execute(
        "SELECT value, \"partition\", \"offset\" FROM read_parquet(?)", [f"{root}/color_votes.parquet"]).fetchall()
    want = sorted(((v.split(",")[0], v.lower(), p, o) for v, p, o in table if v is not None and "," in v),
                  key=lambda r: (r[2], r[3]))
    assert got == want


def test_flat_map_matches_plain_python(spark):
    root = scale_dir("odd")
    got = sorted(spark_rows(words.custom_flat_map(spark, root).select("value", "partition", "offset", "pos"))[1],
                 key=lambda r: (r[1], r[2], r[3]))
    table = duckdb.connect().execute(
        "SELECT value, \"partition\", \"offset\" FROM read_parquet(?)", [f"{root}/text_lines.parquet"]).fetchall()
    want = sorted(((w, p, o, i) for v, p, o in table for i, w in enumerate(words.whitespace_words(v))),
                  key=lambda r: (r[1], r[2], r[3]))
    assert got == want


def test_balance_changelog_ends_at_the_balances(spark):
    root = scale_dir("sf0.001")
    log = SJ.balance_changelog_stream(spark, root)
    last = log.groupBy("customerId").agg(F.max_by(F.struct("customerName", "count", "balance",
                                                           "transactionTimestamp"), "batch_id").alias("s"))
    last = last.select("customerId", "s.*")
    assert spark_rows(last)[1] == spark_rows(bank.bank_balance(spark, root))[1]
