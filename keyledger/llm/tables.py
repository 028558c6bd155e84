"""Folds and bounded samples of rows, chosen by hashes of their keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, parts: int) -> Column:
    """The part, from 0 to ``parts - 1``, that a row's key belongs to: CRC-32 of the key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(-1))


def sample_by_hash(df: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all rows if there are no more.

    The choice is the same on every run and moves no data.
    """
    total = df.count() if total is None else total
    if total <= rows:
        return df
    steps = 1_000_000
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(steps)) < int(steps * rows / total))
