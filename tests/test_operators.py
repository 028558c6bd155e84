"""Operators against brute-force versions, on small rows built here with odd cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyledger.operators.fold import fold_by_key
from keyledger.operators.joins import broadcast_if_small
from keyledger.operators.latest import compact_log, latest_by_key, table_from_changelog
from keyledger.operators.scan import Running, running_aggregates

BASE = datetime(2026, 3, 2)
SCHEMA = "k string, v long, timestamp timestamp, partition int, offset long"


def _rows(spec):
    return [(k, v, BASE + timedelta(seconds=s), 0, i) for i, (k, v, s) in enumerate(spec)]


row_spec = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.one_of(st.none(), st.integers(-50, 50)),
              st.integers(0, 400)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(row_spec, st.sampled_from([1, 60, 100000]))
def test_running_aggregates_equal_a_plain_window(spark, spec, bucket_seconds):
    df = spark.createDataFrame(_rows(spec), SCHEMA)
    specs = [Running("n", "count"), Running("total", "sum", "v"), Running("top", "max", "v"),
             Running("prev", "last", "v", inclusive=False), Running("cur", "last", "v")]
    got = running_aggregates(df, ["k"], specs, bucket_seconds=bucket_seconds)
    w = Window.partitionBy("k").orderBy("timestamp", "partition", "offset")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "*", F.count(F.lit(1)).over(upto).alias("n"), F.coalesce(F.sum("v").over(upto), F.lit(0)).alias("total"),
        F.max("v").over(upto).alias("top"), F.lag("v").over(w).alias("prev"), F.col("v").alias("cur"))
    assert _sorted(got) == _sorted(want)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_latest_by_key_keeps_a_final_null_and_changelog_drops_it(spark):
    df = spark.createDataFrame(_rows([("a", 1, 0), ("a", None, 5), ("b", 2, 1), ("b", 3, 1)]), SCHEMA)
    latest = {r["k"]: r["v"] for r in latest_by_key(df, ["k"], ["v"]).collect()}
    assert latest == {"a": None, "b": 3}
    table = {r["k"]: r["v"] for r in table_from_changelog(df, ["k"], "v").collect()}
    assert table == {"b": 3}


def test_compaction_is_idempotent(spark):
    rows = [(k, v, "t", p, o, BASE) for (k, v, p, o) in
            [("a", "1", 0, 0), ("a", "2", 0, 1), ("a", "x", 1, 0), ("b", None, 0, 2), ("b", "3", 0, 1),
             (None, "z", 0, 3), ("c", "4", 0, 4)]]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, "
                                     "timestamp timestamp")
    once = compact_log(df)
    assert sorted((r["key"], r["partition"], r["value"]) for r in once.collect()) == [
        ("a", 0, "2"), ("a", 1, "x"), ("c", 0, "4")]
    assert _sorted(compact_log(once)) == _sorted(once)


def test_fold_by_key_equals_a_sequential_fold(spark):
    rng = random.Random(7)
    spec = [(rng.choice(["hot", "hot", "hot", "a", "b"]), rng.randint(-9, 9), rng.randint(0, 20000))
            for _ in range(300)]
    df = spark.createDataFrame(_rows(spec), SCHEMA)

    def fold(acc, rows):
        text = acc["trail"]
        for v in rows["v"]:
            text = (text + "," + str(v))[-40:]
        return {"trail": text, "n": acc["n"] + len(rows["v"])}

    def merge(earlier, later):
        if later["n"] == 0:
            return earlier
        joined = earlier["trail"] + later["trail"]
        return {"trail": joined[-40:], "n": earlier["n"] + later["n"]}

    got = {r["k"]: (r["trail"], r["n"]) for r in fold_by_key(
        df, ["k"], "trail string, n long", {"trail": "", "n": 0}, fold, merge, bucket_seconds=600).collect()}
    pdf = pd.DataFrame(spec, columns=["k", "v", "s"]).reset_index().sort_values(["s", "index"])
    want = {}
    for k, group in pdf.groupby("k"):
        text = ""
        for v in group["v"]:
            text = (text + "," + str(v))[-40:]
        want[k] = (text, len(group))
    assert got == want


def test_broadcast_only_under_the_row_limit(spark):
    small = spark.range(10)
    big = spark.range(50)
    joined_small = spark.range(100).join(broadcast_if_small(small, 20), "id")
    joined_big = spark.range(100).join(broadcast_if_small(big, 20), "id")
    assert "BroadcastHashJoin" in joined_small._jdf.queryExecution().executedPlan().toString()
    assert joined_small.count() == 10 and joined_big.count() == 50
    wide = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("pad"))
    assert broadcast_if_small(wide, 20, max_bytes=5000) is wide
    assert broadcast_if_small(wide, 20, max_bytes=50000) is not wide


def test_a_hot_key_is_spread_over_tasks(spark):
    """A key with a third of the rows lands in several tasks, where a per-key window uses one."""
    n, hot = 30000, 10000
    df = spark.range(n).select(
        F.when(F.col("id") < hot, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
        .alias("k"),
        F.lit(1).cast("long").alias("v"),
        (F.lit(BASE).cast("timestamp") + F.make_interval(secs=F.col("id") % 20000)).alias("timestamp"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"))
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        scanned = running_aggregates(df, ["k"], [Running("n", "count")], bucket_seconds=60)
        hot_tasks = len(scanned.where(F.col("k") == "hot").groupBy(F.spark_partition_id().alias("p"))
                        .agg(F.max("n")).collect())
        plain = df.withColumn("n", F.count(F.lit(1)).over(
            Window.partitionBy("k").orderBy("timestamp", "partition", "offset")))
        plain_tasks = len(plain.where(F.col("k") == "hot").groupBy(F.spark_partition_id().alias("p"))
                          .agg(F.max("n")).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert plain_tasks == 1
    assert hot_tasks >= 4
    assert scanned.where(F.col("k") == "hot").agg(F.max("n")).first()[0] == hot
