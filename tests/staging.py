"""Stage a table as several ordered files so a stream reads it in several micro-batches."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def stage_in_parts(spark: SparkSession, source_root: str, name: str, dest_root: str, parts: int = 3) -> str:
    """Copy ``name`` into ``dest_root/name.parquet/`` as ``parts`` files split by offset range.

    Each file gets a later modification time than the one before, which is
    the order a file stream reads them in.
    """
    df = spark.read.parquet(f"{source_root}/{name}.parquet")
    bounds = df.agg(F.min("offset"), F.max("offset")).first()
    lo, hi = bounds[0], bounds[1]
    width = (hi - lo) // parts + 1
    folder = f"{dest_root}/{name}.parquet"
    stamp = time.time() - 1000
    for i in range(parts):
        chunk = df.where((F.col("offset") >= lo + i * width) & (F.col("offset") < lo + (i + 1) * width))
        tmp = f"{dest_root}/_stage_{name}_{i}"
        chunk.coalesce(1).write.parquet(tmp)
        (src,) = glob.glob(f"{tmp}/part-*.parquet")
        os.makedirs(folder, exist_ok=True)
        target = f"{folder}/part-{i:05d}.parquet"
        os.link(src, target)
        os.utime(target, (stamp + i * 10, stamp + i * 10))
    return folder
