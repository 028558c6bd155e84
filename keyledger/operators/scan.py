"""Running (prefix) aggregates per key that stay parallel under key skew.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to
one task; when one key holds a third of the data that task holds a third of
the data.  ``running_aggregates`` splits each key's ordered rows into time
buckets and works in two levels:

1. per (key, bucket) totals, a grouped aggregate with a partial step;
2. per key, an exclusive prefix of those totals over buckets - this window
   sees one row per non-empty bucket, not one per record;
3. each bucket's prefix becomes a "head" row that is unioned with the
   bucket's records and sorted before them, so one window over
   (key, bucket) gives every record the prefix plus its in-bucket value.

The input is computed once and stored, since both the totals and the records
are read from it; callers pass only the columns they need.  The records are
shuffled once, by (key, bucket), together with the small head rows; no join and no second sort of the records are needed.  Buckets come
from the first order column (a timestamp), so bucket order agrees with
record order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.operators.ordering import RECORD_ORDER, order_struct
from keyledger.session import stored

KINDS = ("count", "sum", "max", "last", "known")


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``kind`` is ``count`` (rows), ``sum`` or ``max`` of ``column``, or ``last``
    (the value of ``column`` on the latest row) or ``known`` (its latest value
    that is not null).  ``inclusive=False`` leaves the
    current row out, so ``last`` then means "previous value".
    """

    name: str
    kind: str
    column: str | None = None
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")
        if self.kind != "count" and self.column is None:
            raise ValueError(f"{self.kind} needs a column")


def time_bucket(time_col: str = "timestamp", seconds: int = 60) -> Column:
    """Bucket number of an instant, ``seconds`` wide."""
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(seconds * 1_000_000))


def running_aggregates(df: DataFrame, keys: list[str], specs: list[Running],
                       order: tuple[str, ...] | list[str] = RECORD_ORDER,
                       bucket: Column | None = None, bucket_seconds: int = 60) -> DataFrame:
    """Add one column per spec: its value over the key's rows up to this row in ``order``.

    ``keys`` must not be null (filter them first).  ``order`` must be unique
    within a key and its first column must agree with ``bucket``, by default a
    ``bucket_seconds`` wide bucket of ``order[0]``.
    """
    order = list(order)
    b = "__bucket"
    data = stored(df.withColumn(b, bucket if bucket is not None else time_bucket(order[0], bucket_seconds)), "running-scan")
    part = [*keys, b]

    per_bucket = []
    for s in specs:
        name = f"__b_{s.name}"
        if s.kind == "count":
            per_bucket.append(F.count(F.lit(1)).alias(name))
        elif s.kind == "sum":
            per_bucket.append(F.sum(s.column).alias(name))
        elif s.kind == "max":
            per_bucket.append(F.max(s.column).alias(name))
        elif s.kind == "known":
            position = F.when(F.col(s.column).isNotNull(), order_struct(order))
            per_bucket.append(F.max_by(F.col(s.column), position).alias(name))
        else:
            per_bucket.append(F.max_by(F.col(s.column), order_struct(order)).alias(name))
    stats = data.groupBy(*part).agg(*per_bucket)

    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prior_cols = []
    for s in specs:
        col = F.col(f"__b_{s.name}")
        if s.kind in ("count", "sum"):
            prior = F.coalesce(F.sum(col).over(before), F.lit(0))
        elif s.kind == "max":
            prior = F.max(col).over(before)
        else:
            prior = F.last(col, ignorenulls=s.kind == "known").over(before)
        prior_cols.append(prior.alias(f"__p_{s.name}"))
    prior = stats.select(*part, *prior_cols)

    row_weights, head_weights = [], []
    for s in specs:
        weight, prior_col = f"__w_{s.name}", f"__p_{s.name}"
        kind_type = prior.schema[prior_col].dataType
        value = F.lit(1) if s.kind == "count" else F.col(s.column)
        row_weights.append(value.cast(kind_type).alias(weight))
        head_weights.append(F.col(prior_col).alias(weight))
    rows = data.select(*data.columns, F.lit(1).alias("__is_row"), *row_weights)
    heads = prior.select(*part, F.lit(0).alias("__is_row"), *head_weights)
    both = rows.unionByName(heads, allowMissingColumns=True)

    ordering = ["__is_row", *order]
    upto = Window.partitionBy(*part).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = Window.partitionBy(*part).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    out = []
    for s in specs:
        w = upto if s.inclusive else until
        weight = F.col(f"__w_{s.name}")
        if s.kind in ("count", "sum"):
            v = F.sum(weight).over(w)
        elif s.kind == "max":
            v = F.max(weight).over(w)
        else:
            v = F.last(weight, ignorenulls=s.kind == "known").over(w)
        out.append(v.alias(s.name))
    return both.select("*", *out).where(F.col("__is_row") == 1).select(*df.columns, *[s.name for s in specs])
