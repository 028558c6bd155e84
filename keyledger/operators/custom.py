"""Caller-supplied functions: per-record predicates and mappers, one-to-many maps, ordered folds.

A caller passes either a Column function (stays in the JVM, the fast path) or
a plain Python function, which runs through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType


def as_column_fn(fn: Callable, python: bool, return_type: DataType) -> Callable[[Column], Column]:
    """Wrap a per-value Python function as a vectorised pandas UDF, or pass a Column function through."""
    if not python:
        return fn

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: fn(None if v is None or (isinstance(v, float) and pd.isna(v)) else v))

    return apply


def map_records(records: DataFrame, predicate: Callable | None = None, key: Callable | None = None,
                value: Callable | None = None, python: bool = False) -> DataFrame:
    """Filter records with ``predicate`` and replace key and/or value with functions of the value.

    Each function receives the value column (or, with ``python=True``, each
    value) and the record keeps its partition and offset.
    """
    out = records
    if predicate is not None:
        out = out.where(as_column_fn(predicate, python, "boolean")(F.col("value")))
    cols = {"key": F.col("key"), "value": F.col("value")}
    if key is not None:
        cols["key"] = as_column_fn(key, python, StringType())(F.col("value"))
    if value is not None:
        cols["value"] = as_column_fn(value, python, StringType())(F.col("value"))
    return out.select(cols["key"].alias("key"), cols["value"].alias("value"), "partition", "offset")


def flat_map_values(records: DataFrame, fn: Callable, python: bool = False) -> DataFrame:
    """One output record per element of ``fn(value)``, keeping the key and the source position.

    The order of a record's outputs is kept in ``pos``.
    """
    produce = as_column_fn(fn, python, ArrayType(StringType()))
    return records.select(
        "key", "partition", "offset", F.posexplode(produce(F.col("value"))).alias("pos", "value")
    ).select("key", "value", "partition", "offset", "pos")


def flat_map_columns(records: DataFrame, fn: Callable[[str | None], Iterable[tuple]], returns: str,
                     name: str | None = None) -> DataFrame:
    """One output record per tuple of ``fn(value)``, with the columns of the DDL ``returns`` instead of the value.

    With ``name`` the function can also be called from SQL, as in
    ``SELECT t.* FROM records, LATERAL name(value) t``.
    """

    class Produce:
        def eval(self, value: str | None) -> Iterator[tuple]:
            yield from fn(value)

    produce = F.udtf(Produce, returnType=returns)
    if name:
        records.sparkSession.udtf.register(name, produce)
    return records.lateralJoin(produce(F.col("value").outer())).drop("value")
