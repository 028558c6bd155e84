"""Ordered folds with a caller-supplied accumulator, split so that no key sits in one task.

A fold ``acc = fold(acc, rows)`` over each key's records in order is
sequential by nature.  Given also ``merge(earlier, later)`` - which combines
the accumulators of two consecutive runs of records - the work splits:

1. records are hash-partitioned by (key, time bucket) and sorted within each
   partition; ``mapInPandas`` folds each run of one (key, bucket) in order;
2. the per-bucket accumulators, one row per non-empty bucket, are
   partitioned by key, sorted by bucket and merged in order.

Python sees Arrow batches, never one task per group; the caller's function
gets numpy slices of consecutive rows.  A hot key's records
are spread over as many tasks as it has buckets.  A run that continues into
the next batch keeps its accumulator, so batch boundaries do not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType, _parse_datatype_string

from keyledger.operators.ordering import RECORD_ORDER
from keyledger.operators.scan import time_bucket

Fold = Callable[[dict, dict], dict]
Merge = Callable[[dict, dict], dict]


def _run_bounds(pdf: pd.DataFrame, cols: list[str]) -> Iterator[tuple[tuple, int, int]]:
    """Consecutive runs of equal ``cols`` in a sorted frame: identity, start and end row."""
    if pdf.empty:
        return
    values = [pdf[c].to_numpy() for c in cols]
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for v in values:
        change[1:] |= v[1:] != v[:-1]
    starts = np.flatnonzero(change).tolist() + [len(pdf)]
    for a, b in zip(starts[:-1], starts[1:]):
        yield tuple(v[a] for v in values), a, b


def _runs_folded(batches: Iterator[pd.DataFrame], ident_cols: list[str], out_cols: list[str],
                 start: Callable[[], dict], step: Callable[[dict, dict], dict],
                 data_cols: list[str]) -> Iterator[pd.DataFrame]:
    """Fold each run of equal ``ident_cols`` with ``step(acc, {column: numpy slice})``."""
    pending_ident, pending_acc = None, None
    for pdf in batches:
        arrays = {c: pdf[c].to_numpy() for c in data_cols}
        rows = []
        for ident, a, b in _run_bounds(pdf, ident_cols):
            run = {c: arr[a:b] for c, arr in arrays.items()}
            if pending_ident is not None and ident == pending_ident:
                pending_acc = step(pending_acc, run)
                continue
            if pending_ident is not None:
                rows.append({**dict(zip(ident_cols, pending_ident)), **pending_acc})
            pending_ident, pending_acc = ident, step(start(), run)
        if rows:
            yield pd.DataFrame(rows, columns=out_cols)
    if pending_ident is not None:
        yield pd.DataFrame([{**dict(zip(ident_cols, pending_ident)), **pending_acc}], columns=out_cols)


def fold_by_key(df: DataFrame, keys: list[str], acc_schema: str, zero: dict, fold: Fold, merge: Merge,
                order: tuple[str, ...] | list[str] = RECORD_ORDER, bucket_seconds: int = 60,
                partitions: int | None = None) -> DataFrame:
    """One row per key: the key columns and the accumulator after all of the key's rows in ``order``.

    ``acc_schema`` is a DDL struct body (``"count long, total long"``).
    ``fold(acc, rows)`` receives consecutive rows of one key, already in
    order, as ``{column: numpy array}`` and returns the new accumulator;
    ``merge(earlier, later)`` combines the accumulators of two consecutive runs.
    ``bucket_seconds`` bounds the records one task folds for one key: a key's
    records within one bucket are folded together, so the width should keep a
    hot key's bucket well within a task's memory.
    """
    order = list(order)
    acc_type = _parse_datatype_string(acc_schema)
    acc_fields = [f.name for f in acc_type.fields]
    key_fields = [df.schema[k] for k in keys]
    bucket = "__bucket"
    partial_schema = StructType([*key_fields, StructField(bucket, LongType()), *acc_type.fields])
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    level1_cols = [*keys, bucket]

    data_cols = [c for c in df.columns if c not in keys]

    def fold_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _runs_folded(batches, level1_cols, [*level1_cols, *acc_fields],
                                lambda: dict(zero), fold, data_cols)

    bucketed = df.withColumn(bucket, time_bucket(order[0], bucket_seconds))
    partial = (bucketed.repartition(n, *level1_cols)
               .sortWithinPartitions(*level1_cols, *order)
               .mapInPandas(fold_runs, schema=partial_schema))
    return merge_in_order(partial, keys, acc_schema, zero, merge, bucket, n)


def merge_in_order(partials: DataFrame, keys: list[str], acc_schema: str, zero: dict, merge: Merge, order: str,
                   partitions: int | None = None) -> DataFrame:
    """One row per key from accumulators of consecutive runs of its records, merged by ascending ``order``."""
    acc_type = _parse_datatype_string(acc_schema)
    acc_fields = [f.name for f in acc_type.fields]
    schema = StructType([*(partials.schema[k] for k in keys), *acc_type.fields])
    n = partitions or int(partials.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def merge_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def step(acc: dict, run: dict) -> dict:
            for i in range(len(run[acc_fields[0]])):
                acc = merge(acc, {f: run[f][i] for f in acc_fields})
            return acc
        yield from _runs_folded(batches, keys, [*keys, *acc_fields], lambda: dict(zero), step, acc_fields)

    return partials.repartition(n, *keys).sortWithinPartitions(*keys, order).mapInPandas(merge_runs, schema=schema)
