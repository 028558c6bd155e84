"""Properties: input partitioning never changes a result; counts add up; upserts are idempotent."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyledger.plans import bulk, colors, words
from tests.conftest import scale_dir
from tests.oracle import spark_rows

ENVELOPE = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
BASE = datetime(2026, 3, 2)


def _same(a, b) -> bool:
    return spark_rows(a)[1] == spark_rows(b)[1]


votes = st.lists(st.tuples(st.sampled_from(["ann", "Ann", "bob", "", "cy"]),
                           st.sampled_from(["red", "RED", "blue", "green", "yellow", "", " red"]),
                           st.integers(0, 50)), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(votes)
def test_colour_counts_sum_to_users_with_a_valid_vote(spark, spec):
    rows = [(None, f"{u},{c}", "t", 0, i, BASE + timedelta(seconds=s)) for i, (u, c, s) in enumerate(spec)]
    clean = colors.clean_votes(spark.createDataFrame(rows, ENVELOPE))
    counts = {r["color"]: r["count"] for r in colors.color_counts(clean).collect()}
    assert sum(counts.values()) == clean.select("user").distinct().count()
    assert counts == _replayed_counts(clean)
    changes = colors.color_count_changes(clean).collect()
    when = {r["offset"]: r["timestamp"] for r in clean.collect()}
    last = {}
    for r in sorted(changes, key=lambda r: (when[r["offset"]], r["partition"], r["offset"], r["step"])):
        last[r["color"]] = r["count"]
    assert last == counts


def _replayed_counts(clean) -> dict:
    """Apply the valid votes one by one in record order, as a plain loop."""
    rows = sorted(clean.collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    current, seen = {}, set()
    for r in rows:
        current[r["user"]] = r["color"]
        seen.add(r["color"])
    out = {c: 0 for c in seen}
    for c in current.values():
        out[c] += 1
    return out


def test_routed_upsert_is_idempotent_under_replay(spark):
    df = spark.read.parquet(f"{scale_dir('odd')}/bulk_requests.parquet")
    half = df.count() // 2
    once = bulk.routed_documents(df)
    replayed = bulk.routed_documents(df.unionByName(df.where(F.col("offset") < half)))
    assert _same(once, replayed)


def _java_space_split(text: str) -> list[str]:
    """Split on U+0020 the way a Java split(" ") does: trailing empty tokens are dropped."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


texts = st.lists(st.text(alphabet=st.sampled_from([" ", " ", "a", "B", "\t", "\n", "ß", "İ", "語", ","]),
                         max_size=12), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None)
@given(texts)
def test_space_tokens_equal_a_java_style_split(spark, values):
    from keyledger.functions.text import space_tokens

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", space_tokens(F.col("v")).alias("t")).collect()}
    assert got == {i: _java_space_split(v) for i, v in enumerate(values)}
