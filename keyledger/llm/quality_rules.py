"""Keep or drop documents by plain text measures and by how much their wording resembles trusted text.

The wording test compares two multinomial models over hashed words and word
pairs: one of trusted documents, one of the whole corpus.  A document's score is
its log-likelihood ratio per feature, so long and short texts compare alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.mixing import words

BUCKETS = 1 << 13
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
#: So many ids of trusted documents are sent to every executor; more are joined by a shuffle.
MOST_SENT = 4_000_000


def held(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns that are computed once, however often later expressions use them.

    The optimizer copies a projected expression to each place that uses it, but
    not across a generator; this one makes a single row.
    """
    made = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(made)))


def pairs(hashes: Column, apart: int) -> Column:
    """The hash of each element together with the one ``apart`` places later."""
    left = F.slice(hashes, 1, F.greatest(F.size(hashes) - apart, F.lit(0)))
    right = F.slice(hashes, apart + 1, F.greatest(F.size(hashes) - apart, F.lit(0)))
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window that the text holds twice or more, from the hashes of its windows in order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    count = F.size(windows) - 1
    twins = F.zip_with(F.slice(placed, 1, count), F.slice(placed, 2, count),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    places = F.sort_array(F.array_distinct(F.flatten(twins)))
    # each window adds the words up to the next one, at most its own
    total = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, p: F.struct(
        (s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"), p.alias("last")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total["n"]).otherwise(0)


def buckets(word: Column, pair: Column) -> Column:
    """The bucket of each word and each pair of neighbouring words."""
    return F.transform(F.concat(word, pair), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def hashed(docs: DataFrame) -> DataFrame:
    """``docs`` with the words of ``text``, their hashes and the hashes of neighbouring pairs."""
    docs = held(docs, __words=words(F.col("text")))
    docs = held(docs, __one=F.transform("__words", lambda w: F.xxhash64(w)))
    return held(docs, __two=pairs(F.col("__one"), 1))


def wording_weights(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """The log-likelihood ratio of each bucket, from all ``docs`` (id, text) and those of them that ``trusted_ids`` names.

    Every bucket has one occurrence more than counted, in either model.  One
    pass over the texts counts for both.
    """
    named = trusted_ids.select("id").distinct().withColumn("trusted", F.lit(True))
    size = named.count()
    if size == 0:
        return [0.0] * BUCKETS
    rows = hashed(docs.join(F.broadcast(named) if size <= MOST_SENT else named, "id", "left"))
    bucket = rows.select("trusted", F.explode(buckets(F.col("__one"), F.col("__two"))).alias("bucket"))
    counts = bucket.groupBy("bucket").agg(F.count("bucket").alias("raw"), F.count("trusted").alias("target")).collect()
    raw, target = ({r["bucket"]: r[name] for r in counts} for name in ("raw", "target"))  # one row a bucket
    all_raw, all_target = sum(raw.values()) + BUCKETS, sum(target.values()) + BUCKETS
    return [math.log((target.get(b, 0) + 1) / all_target) - math.log((raw.get(b, 0) + 1) / all_raw)
            for b in range(BUCKETS)]


def judged(docs: DataFrame, trusted_ids: DataFrame, least_ratio: float = -0.1) -> DataFrame:
    """Rows (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, ratio, kept).

    ``docs`` has ``id`` and ``text``; ``trusted_ids`` names trusted documents,
    all of which make the target model.  The raw model counts every document.
    A null text has no words and fails; without trusted documents only the
    plain measures decide.
    """
    docs = docs.select("id", "text")
    weights = wording_weights(docs, trusted_ids)
    weight = F.lit(weights)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    found = hashed(docs)
    found = held(found, __lines=lines, __four=pairs(F.col("__two"), 2))
    found = held(found, __eight=pairs(F.col("__four"), 4))
    features = buckets(F.col("__one"), F.col("__two"))
    ratio = F.aggregate(features, F.lit(0.0), lambda s, b: s + F.get(weight, b))
    found = found.select(
        "id",
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("__eight")).cast("long").alias("n_repeat_words"),
        (ratio / F.greatest(F.size("__one") + F.size("__two"), F.lit(1))).alias("ratio"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return held(found, base_failed=failed).select("*", (~F.col("base_failed") & (F.col("ratio") >= least_ratio)).alias("kept"))
