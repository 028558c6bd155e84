"""Session helpers.

Jobs never build their own session: they take the caller's ``SparkSession``.
``local_session`` exists for tests and local runs.  ``shared_dir`` returns the
shared folder that the cluster names in ``spark.checkpoint.dir``; streaming
checkpoints and materialised intermediate tables are written below it so that
they survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: The folders that ``stored`` made within the innermost ``temporary_tables`` block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def local_session(app: str = "keyledger", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions coalesce and skewed joins split at
    run time; the UI is off because nothing should open a port.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    A local session that names none gets a temporary folder, which its single
    machine shares with itself.  On a cluster that is an error: a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyledger-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written below the shared folder and read back.

    Several reads of it then neither repeat the work nor depend on an executor
    that may be lost, and Spark knows the table's size when it chooses a join.
    The folder stays, unless a ``temporary_tables`` block encloses the call.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    if (made := _temporary.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that ``stored`` wrote in it, also after an error.

    Results that depend on them must have been written by then.
    """
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
