"""Latest value per key: changelog-as-table and log compaction.

Both are aggregations (``max_by`` over the order struct), so Spark runs a
partial aggregate before the shuffle: a hot key costs one row per map task,
not all of its records in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators.ordering import RECORD_ORDER, order_struct


def latest_by_key(df: DataFrame, keys: list[str], cols: list[str],
                  order: tuple[str, ...] | list[str] = RECORD_ORDER) -> DataFrame:
    """One row per key with ``cols`` taken from the key's last row in ``order``.

    A null in the last row is kept (it is how a changelog deletes a key), so
    callers drop deletes afterwards with ``drop_deletes``.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct(order)).alias("__latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in cols])


def first_by_key(df: DataFrame, keys: list[str], cols: list[str],
                 order: tuple[str, ...] | list[str] = RECORD_ORDER) -> DataFrame:
    """One row per key with ``cols`` taken from the key's first row in ``order``."""
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), order_struct(order)).alias("__first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in cols])


def table_from_changelog(changes: DataFrame, keys: list[str], value: str,
                         order: tuple[str, ...] | list[str] = RECORD_ORDER,
                         extra: list[str] | None = None) -> DataFrame:
    """Read a changelog as a table: the last change per key wins, a null value deletes.

    Keys whose last change is a delete are absent, including keys that were
    deleted without ever existing.
    """
    cols = [value, *(extra or [])]
    return latest_by_key(changes, keys, cols, order).where(F.col(value).isNotNull())


def compact_log(records: DataFrame, key: str = "key", scope: tuple[str, ...] = ("topic", "partition"),
                position: str = "offset", value: str = "value") -> DataFrame:
    """Log compaction: the record with the greatest ``position`` per key within each scope.

    Null keys cannot be compacted and are dropped; a key whose last record has
    a null value (a tombstone) is removed.  Records are returned whole, with
    their original position, so compacting the output again changes nothing.
    """
    cols = records.columns
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(position)).alias("__last")
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(*scope, key)
        .agg(last)
        .select(*[F.col(f"__last.{c}").alias(c) for c in cols])
        .where(F.col(value).isNotNull())
    )
