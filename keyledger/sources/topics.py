"""Reading topics as batches and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyledger.session import stored

ENVELOPE = ("key", "value", "topic", "partition", "offset", "timestamp")


def table_path(root: str, name: str) -> str:
    """Location of the table ``name`` under ``root`` (a Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of a topic's records with key and value as text.

    Every record is returned, repeats included, with no parsing or filtering:
    the form for inspection and for replaying a topic from the earliest record.
    """
    df = read_table(spark, root, name)
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        *[c for c in ("topic", "partition", "offset", "timestamp") if c in df.columns],
    )


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system (any Hadoop URI)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic's files from the earliest one.

    A topic stored as a folder is streamed as it grows; one stored as a single
    file is picked out of ``root`` with a glob.  Where the stream resumes is
    decided by the checkpoint of the query that reads it, so a new query name
    starts from the beginning.
    """
    path = table_path(root, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def lines_as_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Text lines as records with no key: ``key`` is null and the line is the value, unchanged."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col(value).cast("string").alias("value"),
                        *[c for c in lines.columns if c != value])


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of text files and its subfolders: each line with its ``file`` and where its part begins (``block``).

    Only a line feed ends a line.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select("value", F.col("_metadata.file_path").alias("file"),
                                      F.col("_metadata.file_block_start").alias("block"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Add ``line``, the number of each line in its file from 0, to a batch of ``stream_lines``.

    Files are read in parts by several tasks.  Lines are numbered within their
    part, and the lines of earlier parts of the file are added.
    """
    lines = stored(lines.withColumn("place", F.monotonically_increasing_id()), "text-lines")
    parts = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("place").alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    parts = parts.select("file", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(parts, ["file", "block"]).select("value", "file", (F.col("place") + F.col("shift")).alias("line"))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, stream: bool = True,
               starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Read a Kafka topic with Spark's Kafka source, as the record envelope with text key and value.

    ``startingOffsets=earliest`` makes a query with no saved position start at
    the first record; once the query has a checkpoint, the checkpoint decides.
    """
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp")
