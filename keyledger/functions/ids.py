"""Deterministic record identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_id(*cols: Column | str) -> Column:
    """A stable unique id from the columns that identify a record.

    ``(topic, partition, offset)`` identifies a topic record, so hashing it
    gives every record, repeats included, its own id, and a rerun gives the
    same ids.  ``uuid()`` would differ on every run and after a task retry.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\u0000"))
             for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)
