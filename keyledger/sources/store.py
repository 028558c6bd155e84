"""A table that batches update by key, cut into buckets so that a small batch rewrites only what it touches.

Each batch writes the buckets it changes to a folder of its own and then a small
list of which version of each bucket holds.  Both are written once and nothing is
overwritten, so a batch that is replayed after a failure changes nothing, and a
reader sees the table as some whole batch left it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.sources.sinks import write_batch_once

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def folder_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers of the folders ``prefix=N`` in ``path``; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n.removeprefix(f"{prefix}=")) for n in names if n.startswith(f"{prefix}="))


@dataclass(frozen=True)
class KeyedStore:
    """Rows of ``schema`` with unique ``keys`` below ``path``.  The number of ``buckets`` never changes."""

    path: str
    keys: tuple[str, ...]
    schema: str
    buckets: int = 64

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def versions(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """Which batch wrote the current version of each bucket, as it was before batch ``before``."""
        batches = [b for b in folder_numbers(spark, f"{self.path}/current", "batch_id") if before is None or b < before]
        if not batches:
            return {}
        rows = spark.read.schema("bucket int, version long").parquet(f"{self.path}/current/batch_id={batches[-1]}")
        return {r["bucket"]: r["version"] for r in rows.collect()}

    def read(self, spark: SparkSession, before: int | None = None, only: Iterable[int] | None = None) -> DataFrame:
        """The stored rows, as they were before batch ``before``; with ``only``, those of some buckets."""
        held = self.versions(spark, before)
        wanted = held if only is None else [b for b in only if b in held]
        if not wanted:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(f"{self.path}/rows/batch_id={held[b]}/bucket={b}" for b in wanted))

    def touched(self, incoming: DataFrame) -> list[int]:
        return sorted(r[0] for r in incoming.select(self.bucket()).distinct().collect())

    def apply(self, incoming: DataFrame, batch_id: int, merge: Merge) -> None:
        """Replace the buckets that ``incoming`` has keys of by ``merge(stored rows of these buckets, incoming)``.

        Batch ids must rise.  A batch that was already applied is left as it is.
        """
        spark = incoming.sparkSession
        held, touched = self.versions(spark, batch_id), self.touched(incoming)
        if touched:
            rows = merge(self.read(spark, batch_id, touched), incoming).withColumn("bucket", self.bucket())
            written = f"{self.path}/rows/batch_id={batch_id}"
            write_batch_once(rows.repartition("bucket"), written, ("bucket",))
            held = {b: v for b, v in held.items() if b not in touched} | dict.fromkeys(folder_numbers(spark, written, "bucket"), batch_id)
        current = spark.createDataFrame(list(held.items()), "bucket int, version long").coalesce(1)
        write_batch_once(current, f"{self.path}/current/batch_id={batch_id}")
