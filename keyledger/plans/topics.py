"""Topic-level reports over the raw record tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.sources.topics import read_table

# The topics written with the full record envelope.
ENVELOPE_TABLES = ("post_feed", "text_lines", "color_votes", "bank_transactions", "driver_feed", "customer_feed")


def delivery_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): record count and the offset and time ranges written.

    Times are the least and greatest, not those of the first and last offsets.
    The aggregate is partial per task, so one busy partition costs nothing extra.
    """
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    )


def delivery_report(spark: SparkSession, root: str, tables: tuple[str, ...] = ENVELOPE_TABLES) -> DataFrame:
    """Per topic and partition: records written and their offset and time ranges."""
    frames = [read_table(spark, root, t).select("topic", "partition", "offset", "timestamp") for t in tables]
    return delivery_summary(reduce(DataFrame.unionByName, frames))


DELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM (
  SELECT topic, "partition", "offset", "timestamp" FROM post_feed
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM text_lines
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM color_votes
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM bank_transactions
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM driver_feed
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM customer_feed
) GROUP BY topic, "partition"
"""
