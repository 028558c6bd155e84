"""Stream-table enrichment joins.

``broadcast_if_small`` is the only place that decides to broadcast: it checks
the row count of the small side first (stopping as soon as the limit is
passed) and falls back to a shuffle join, where adaptive execution can still
split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.operators.scan import Running, running_aggregates

DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and about ``max_bytes``, else unchanged.

    One small job measures the side: it stops reading after ``max_rows + 1``
    rows and sums the text length of each row's values, an estimate of the
    bytes every executor would receive.
    """
    width = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    measured = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"),
                                          F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    if measured["rows"] <= max_rows and measured["bytes"] <= max_bytes:
        return F.broadcast(df)
    return df


def left_join_table(stream: DataFrame, table: DataFrame, stream_key: str, table_key: str,
                    table_cols: list[str], max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left equi-join of each stream row to the table's row; the table's columns are null on a miss.

    The output keeps the table's key column, so a miss nulls the key as well.
    """
    right = table.select(F.col(table_key).alias("__tk"), *[F.col(c).alias(f"__t_{c}") for c in table_cols])
    right = broadcast_if_small(right, max_broadcast_rows)
    joined = stream.join(right, stream[stream_key] == right["__tk"], "left")
    return joined.select(*stream.columns, "__tk", *[F.col(f"__t_{c}").alias(c) for c in table_cols])


def validity_ranges(changes: DataFrame, key: str, value: str, time_col: str = "timestamp",
                    order: tuple[str, ...] = ("timestamp", "offset")) -> DataFrame:
    """Turn a changelog into ``[valid_from, valid_to)`` ranges, one per change.

    ``valid_to`` is the time of the key's next change (null for the last), so
    two changes at one instant leave an empty range for the earlier one.  The
    window is partitioned by key; it suits dimension changelogs, whose size does
    not grow with the fact stream.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return changes.select(
        "*",
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(w).alias("valid_to"),
    )


def asof_left_join(facts: DataFrame, ranges: DataFrame, fact_key: str, range_key: str,
                   fact_time: str, range_cols: list[str],
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join each fact to the range of its key that contains the fact's time.

    ``ranges`` holds ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null
    for open).  Ranges of a key do not overlap, so each fact gets at most one
    match and later changes never revise it.  The range key is returned, so a
    miss nulls it.
    """
    right = ranges.select(
        F.col(range_key).alias("__rk"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
        *[F.col(c).alias(f"__r_{c}") for c in range_cols],
    )
    right = broadcast_if_small(right, max_broadcast_rows)
    cond = (
        (facts[fact_key] == right["__rk"])
        & (right["__from"] <= facts[fact_time])
        & (right["__to"].isNull() | (facts[fact_time] < right["__to"]))
    )
    joined = facts.join(right, cond, "left")
    return joined.select(*facts.columns, "__rk", *[F.col(f"__r_{c}").alias(c) for c in range_cols])


def asof_from_changelog(facts: DataFrame, changes: DataFrame, key: str, value: str,
                        bucket_seconds: int = 3600) -> DataFrame:
    """Add ``value`` to each fact: that of its key's last change up to the fact's ``timestamp``.

    For changelogs that grow with the facts.  Both sides need ``key`` (not null),
    ``timestamp``, ``partition`` and ``offset``; they are put in one order, changes
    before facts of the same instant, and each fact takes the last change before
    it.  No fact meets more than one change, and a key with many of either is
    spread over tasks.  Facts without an earlier change get null.
    """
    known = changes.select(key, "timestamp", "partition", "offset", F.lit(False).alias("__fact"),
                           F.struct(F.col(value)).alias("__change"))
    both = facts.withColumn("__fact", F.lit(True)).unionByName(known, allowMissingColumns=True)
    found = running_aggregates(both, [key], [Running("__last", "known", "__change")],
                               order=("timestamp", "__fact", "partition", "offset"), bucket_seconds=bucket_seconds)
    return found.where("__fact").select(*facts.columns, F.col("__last")[value].alias(value))
