"""Regrouping a table by its value, with retractions.

When a key's value moves from group ``p`` to group ``c``, a count by group must
subtract one from ``p`` and add one to ``c``.  ``regroup_deltas`` produces those
signed updates from a stream of table updates; summing them per group keeps
groups that everyone left, with count 0, which a latest-then-count plan loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators.ordering import RECORD_ORDER
from keyledger.operators.scan import Running, running_aggregates


def regroup_deltas(updates: DataFrame, key: str, group: str,
                   order: tuple[str, ...] | list[str] = RECORD_ORDER,
                   bucket_seconds: int = 60) -> DataFrame:
    """Signed group updates: ``(step 1, previous group, -1)`` then ``(step 2, new group, +1)``.

    Each update row yields the subtraction (only if the key had a group) and
    the addition.  The previous group comes from a skew-safe running ``last``.
    Output columns: the update's columns, ``step``, ``delta_group`` and ``delta``.
    """
    with_prev = running_aggregates(
        updates, [key], [Running("__prev", "last", group, inclusive=False)], order, bucket_seconds=bucket_seconds
    )
    changes = F.filter(
        F.array(
            F.struct(F.lit(1).alias("step"), F.col("__prev").alias("delta_group"), F.lit(-1).alias("delta")),
            F.struct(F.lit(2).alias("step"), F.col(group).alias("delta_group"), F.lit(1).alias("delta")),
        ),
        lambda c: c["delta_group"].isNotNull(),
    )
    return with_prev.select(*updates.columns, F.explode(changes).alias("__c")).select(
        *updates.columns, "__c.step", "__c.delta_group", "__c.delta"
    )


def running_group_counts(deltas: DataFrame, order: tuple[str, ...] | list[str] = RECORD_ORDER,
                         bucket_seconds: int = 60) -> DataFrame:
    """The group's count after each signed update, in ``order`` then step.

    A group has few distinct values and each holds many updates, so the
    running sum uses the two-level scan rather than one window per group.
    """
    return running_aggregates(
        deltas, ["delta_group"], [Running("count", "sum", "delta")], [*order, "step"],
        bucket_seconds=bucket_seconds,
    )
