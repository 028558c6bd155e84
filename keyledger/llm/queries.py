"""Each operator applied to a whole corpus table: functions of (session, folder with the tables)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm import archives, bpe, classifier, language, mixing, neighbours, ngram_lm, quality_rules, simhash, templates
from keyledger.llm.tables import fold, sample_by_hash
from keyledger.session import run_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
#: The least probability of good quality at which a document counts as good.
GOOD = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents as operators take them: ``id``, ``text``, ``lang`` and ``source``."""
    return table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text", "lang", "source")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; token counts and SHA-256 digests of ids and texts."""
    vocabulary = bpe.share_vocabulary(spark, vocabulary_path())
    trip = documents(spark, root).select("id", bpe.round_trip(F.col("text"), vocabulary).alias("trip"))
    return trip.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash of three-word runs and its group of texts that differ in at most two bits."""
    found = simhash.near_duplicates(documents(spark, root), width=3, bits=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2, 1 takes, at most three passes over a source."""
    return mixing.mixed(documents(spark, root), (5, 2, 1), 3).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language by models of the documents outside the held-out third."""
    docs = documents(spark, root)
    held_out = fold("id", 3) == 1
    learned = language.learn_languages(docs.where(~held_out))
    told = docs.select("id", held_out.alias("held_out"), language.judged(F.col("text"), learned).alias("told"))
    return told.select(F.col("id").alias("doc_id"), "held_out", F.col("told.lang").alias("lang_pred"), "told.score",
                       "told.nats", "told.accepted")


def quality_model(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> classifier.QualityModel:
    """A model of about ``rows`` labelled documents outside the held-out quarter.

    The sample is drawn from the narrow table of labels, so only documents that
    teach the model are moved.
    """
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    chosen = sample_by_hash(labels.where("label in (0, 1)").where(fold("id", 4) != 2), "id", rows)
    return classifier.learn_quality(docs.select("id", "text").join(F.broadcast(chosen), "id"), rows)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality by a model of labelled documents outside the held-out quarter."""
    docs = documents(spark, root)
    score = classifier.quality_score(F.col("text"), quality_model(docs, table(spark, root, "labels")))
    return (docs.select(F.col("id").alias("doc_id"), (fold("id", 4) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


#: Verdict and rule: a host with all its subdomains, and the start of a path.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it is kept; documents labelled as good are the trusted ones."""
    trusted = table(spark, root, "labels").where("quality = 1").select(F.col("doc_id").alias("id"))
    return quality_rules.judged(documents(spark, root), trusted).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, root, "pages").select(F.col("page_id").alias("id"), "url", "html")
    return templates.extracted(pages).select(F.col("id").alias("page_id"), "url", "text",
                                             F.length("text").cast("long").alias("n_chars"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("id") % 20 == 0), k=20)


def corpus_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a model of the documents outside the held-out seventh."""
    docs = documents(spark, root)
    held_out = fold("id", 7) == 2
    model = ngram_lm.learned_model(docs.where(~held_out))
    told = docs.select("id", held_out.alias("held_out"), ngram_lm.likelihood(F.col("text"), model).alias("told"))
    return told.select(F.col("id").alias("doc_id"), "held_out", "told.n_tokens", "told.n_known",
                       F.lit(model.tokens).cast("long").alias("train_tokens"), "told.base_score", "told.score")


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and list the captures read back, ordered by url.

    Pages carry no capture time; their number stands in for it, in seconds, which keeps their order.
    """
    pages = table(spark, root, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"),
                                               F.timestamp_seconds("page_id").alias("captured"))
    folder, crawl = run_dir(spark, "archives"), str(uuid.uuid4())
    archives.write_archives(pages, folder, crawl)
    found = archives.capture_histories(archives.read_archives(spark, folder, crawl))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured")
