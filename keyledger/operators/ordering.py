"""Arrival order.

A DataFrame has no order, so every order-sensitive operator takes explicit
order columns.  For topic records the order is ``(timestamp, partition,
offset)``: the producer time first, then the position in the log, which makes
it total because ``(topic, partition, offset)`` identifies a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_ORDER = ("timestamp", "partition", "offset")


def order_struct(order: tuple[str, ...] | list[str] = RECORD_ORDER) -> Column:
    """A struct that compares the way the order columns do, left to right."""
    return F.struct(*[F.col(c) for c in order])
