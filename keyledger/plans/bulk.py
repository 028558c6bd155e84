"""Bulk index requests routed to their own target index.

A request names a target index, a document id and a JSON body.  It is valid
when the index name is legal, the id is non-empty and the body is a JSON
object.  Per (target, id) the last valid request in record order holds, so
applying the requests again, wholly or in part, gives the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions import json as J
from keyledger.operators.latest import latest_by_key
from keyledger.operators.scan import Running, running_aggregates
from keyledger.sources.sinks import upsert_documents, write_new_version
from keyledger.sources.topics import read_table

TABLE = "bulk_requests"

MAX_TARGET_BYTES = 255
# Characters an index name may not contain: space \ / * ? " < > | , #
FORBIDDEN_TARGET_CHARS = r'[ \\/*?"<>|,#]'
# Characters an index name may not start with.
FORBIDDEN_TARGET_START = r"^[-_+]"


def request_failure(target: Column, doc_id: Column, body: Column, parsed_body: Column | None = None) -> Column:
    """Why a request fails, or null when it is valid."""
    return (F.when(target.isNull() | (target == ""), F.lit("target is missing or empty"))
            .when(target != F.lower(target), F.lit("target is not all lower case"))
            .when(F.octet_length(target) > MAX_TARGET_BYTES, F.lit("target is longer than 255 bytes"))
            .when(target.rlike(FORBIDDEN_TARGET_CHARS), F.lit("target contains a forbidden character"))
            .when(target.rlike(FORBIDDEN_TARGET_START), F.lit("target starts with -, _ or +"))
            .when(doc_id.isNull() | (doc_id == ""), F.lit("doc_id is missing or empty"))
            .when(~J.is_object(body, parsed_body), F.lit("body is not a JSON object")))


def with_failure(requests: DataFrame) -> DataFrame:
    parsed = J.with_parsed(requests, "body")
    reason = request_failure(F.col("target"), F.col("doc_id"), F.col("body"), F.col("__doc"))
    return parsed.withColumn("reason", reason).drop("__doc")


def routed_documents(requests: DataFrame) -> DataFrame:
    """The documents after applying every valid request: one row per (target, doc_id)."""
    valid = with_failure(requests).where(F.col("reason").isNull())
    return latest_by_key(valid, ["target", "doc_id"], ["body"])


DOCUMENTS = """target string, doc_id string, body string, version long, created_at timestamp, updated_at timestamp,
               partition int, offset long"""


def document_changes(requests: DataFrame) -> DataFrame:
    """What the valid requests make of each document they name, as rows of ``DOCUMENTS``."""
    valid = with_failure(requests).where(F.col("reason").isNull())
    return valid.select("target", "doc_id", "body", F.lit(1).cast("long").alias("version"),
                        F.col("timestamp").alias("created_at"), F.col("timestamp").alias("updated_at"), "partition",
                        "offset").transform(merge_versions)


def merge_versions(documents: DataFrame) -> DataFrame:
    """One row per document from versions of it: the last body, all versions counted, first and last write time."""
    last = F.max_by(F.struct("body", "updated_at", "partition", "offset"), F.struct("updated_at", "partition", "offset"))
    return documents.groupBy("target", "doc_id").agg(
        last.alias("last"), F.sum("version").alias("version"), F.min("created_at").alias("created_at")).select(
        "target", "doc_id", "last.body", "version", "created_at", "last.updated_at", "last.partition", "last.offset")


def request_outcomes(requests: DataFrame, bucket_seconds: int = 60, stored: DataFrame | None = None) -> DataFrame:
    """Each request's outcome: created, updated or failed, with the version.

    Versions go on from those of the ``stored`` documents, if any.

    The version is a running count per (target, doc_id) from the skew-safe
    scan, so a hot document id does not load a single task.  Failed requests
    go through the same scan under their own key (``__failed``), so the input
    is read once.
    """
    checked = with_failure(requests).select(
        "timestamp", "partition", "offset", "target", "doc_id", "reason",
        F.col("reason").isNotNull().alias("__failed"),
        F.coalesce(F.col("target"), F.lit("")).alias("__target"),
        F.coalesce(F.col("doc_id"), F.lit("")).alias("__doc_id"), F.lit(1).cast("long").alias("__writes"))
    if stored is not None:  # a stored document stands for its earlier requests
        named = checked.where(~F.col("__failed")).select("target", "doc_id").distinct()
        earlier = stored.join(named, ["target", "doc_id"], "left_semi").select(
            F.lit("0001-01-01").cast("timestamp").alias("timestamp"), F.lit(-1).alias("partition"),
            F.lit(-1).cast("long").alias("offset"), "target", "doc_id", F.lit(None).cast("string").alias("reason"),
            F.lit(False).alias("__failed"), F.col("target").alias("__target"), F.col("doc_id").alias("__doc_id"),
            F.col("version").alias("__writes"))
        checked = checked.unionByName(earlier)
    counted = running_aggregates(checked, ["__failed", "__target", "__doc_id"], [Running("version", "sum", "__writes")],
                                 bucket_seconds=bucket_seconds).where("partition >= 0")
    status = (F.when(F.col("__failed"), F.lit("failed"))
              .when(F.col("version") == 1, F.lit("created")).otherwise(F.lit("updated")))
    return counted.select("partition", "offset", "target", "doc_id", status.alias("status"),
                          F.when(~F.col("__failed"), F.col("version").cast("bigint")).alias("version"), "reason")


def apply_requests(requests: DataFrame, stored: DataFrame | None, new_path: str) -> None:
    """Apply a batch of requests to the stored documents and write the result as a new version.

    Documents are written under one folder per target index; a stored document
    with the same (target, doc_id) is replaced when the request is later in
    record order, so applying the same requests again changes nothing.
    """
    valid = with_failure(requests).where(F.col("reason").isNull())
    docs = upsert_documents(stored, valid, ["target", "doc_id"], "body")
    write_new_version(docs, new_path, partition_by=["target"])


# Entry points -------------------------------------------------------------------------------

def routed_bulk_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The documents per target index after applying every valid request."""
    return routed_documents(read_table(spark, root, TABLE))


def write_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each request's outcome: created, updated or failed, with the version."""
    return request_outcomes(read_table(spark, root, TABLE))


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------

CHECKED_REQUESTS = r"""
WITH checked AS (
  SELECT *,
    CASE WHEN target IS NULL OR target = '' THEN 'target is missing or empty'
         WHEN target <> lower(target) THEN 'target is not all lower case'
         WHEN octet_length(encode(target)) > 255 THEN 'target is longer than 255 bytes'
         WHEN regexp_matches(target, '[ \\/*?"<>|,#]') THEN 'target contains a forbidden character'
         WHEN regexp_matches(target, '^[-_+]') THEN 'target starts with -, _ or +'
         WHEN doc_id IS NULL OR doc_id = '' THEN 'doc_id is missing or empty'
         WHEN NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
           THEN 'body is not a JSON object' END AS reason
  FROM bulk_requests
)
"""

ROUTED_BULK_UPSERT_SQL = CHECKED_REQUESTS + """
SELECT target, doc_id, arg_max(body, ("timestamp", "partition", "offset")) AS body
FROM checked WHERE reason IS NULL GROUP BY target, doc_id
"""

WRITE_OUTCOMES_SQL = CHECKED_REQUESTS + """
, versions AS (
  SELECT "partition", "offset", target, doc_id,
    count(*) OVER (PARTITION BY target, doc_id ORDER BY "timestamp", "partition", "offset"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM checked WHERE reason IS NULL
)
SELECT "partition", "offset", target, doc_id, CASE WHEN version = 1 THEN 'created' ELSE 'updated' END AS status,
       CAST(version AS BIGINT) AS version, CAST(NULL AS VARCHAR) AS reason
FROM versions
UNION ALL
SELECT "partition", "offset", target, doc_id, 'failed', CAST(NULL AS BIGINT), reason FROM checked
WHERE reason IS NOT NULL
"""
