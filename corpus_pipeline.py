"""From crawled documents to packed training tokens, in five stages.

Every stage takes (session, documents, folder with the other tables).  All but
the last return rows with the columns of the documents they were given, so that
each can be written and read again before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm import bpe, language, mixing, queries, simhash
from keyledger.llm.classifier import quality_score
from keyledger.session import run_dir, stored, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def operands(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text", "lang", "source")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents written in a language that the corpus names; texts without letters go."""
    learned = language.learn_languages(operands(docs))
    return docs.where(language.judged(F.col("text"), learned)["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good."""
    model = queries.quality_model(operands(docs), queries.table(spark, root, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= queries.GOOD)


def told_apart(docs: DataFrame) -> DataFrame:
    """Rows (document, row): all columns of each document, and its id with a hash of its text.

    Ids may repeat or be missing; only rows that repeat both id and text share a ``row``.
    """
    return docs.select(F.struct(*docs.columns).alias("document"), row_of(docs))


def row_of(docs: DataFrame) -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("row")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Of rows that share the smallest id one stays too.  A document without an id
    goes if a group with ids holds it; others without an id stay once.
    """
    found = simhash.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text", row_of(docs)), 3, 2, ("row",))
    found = stored(found, "groups")
    first = (found.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "row")).alias("first"))
             .select("first.row", F.lit(True).alias("first")))
    rows = stored(found.groupBy("row").agg(F.count("print").alias("times")).join(first, "row", "left"), "group-rows")
    repeated = rows.where("first and times > 1").select("row")
    others = told_apart(docs).join(rows.where("first is null or times > 1").select("row"), "row", "left_anti")
    once = told_apart(docs).join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return others.select("document.*").union(once.select("document.*"))


def target_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat each document as often as the mix takes it; documents it never takes, or without words, go.

    Rows that repeat both id and text are all taken equally often.
    """
    taken = mixing.mixed(docs.select(row_of(docs).alias("id"), "text", "source"), (5, 2, 1), 3).where("size > 0")
    times = taken.groupBy(F.col("id").alias("row")).agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    repeated = told_apart(docs).join(times.where("times > 0"), "row")
    return repeated.select("document", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("document.*")


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, packed in four bytes each, and whether they decode to exactly its text."""
    vocabulary = bpe.share_vocabulary(spark, queries.vocabulary_path())
    trip = docs.select("doc_id", "source", "text", bpe.round_trip(F.col("text"), vocabulary).alias("trip"))
    return trip.select("doc_id", "source", "trip.ids", (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
                       (F.col("trip.text") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES: list[tuple[str, Stage]] = [
    ("known language", known_language),
    ("good quality", good_quality),
    ("one of each group", one_of_each_group),
    ("target mix", target_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``, each written to the shared folder before the next.

    What a stage stores on its way is removed once its result is written.
    """
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            result = stage(spark, docs, root)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
