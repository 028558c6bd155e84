"""Word counts over text lines.

A line is lower-cased with the full Unicode mapping and split on the single
space character only, with the semantics of a Java ``split(" ")``: leading
and inner empty tokens count, trailing ones do not, an empty line is one empty
token and a line of spaces has none.  Counting is one grouped aggregate with a
map-side partial step, so frequent words do not concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.text import lower_text, space_tokens
from keyledger.operators.custom import flat_map_values
from keyledger.operators.scan import Running, running_aggregates
from keyledger.sources.topics import lines_as_records, read_table

TABLE = "text_lines"


def line_tokens(records: DataFrame) -> DataFrame:
    """One row per token: ``partition, offset, pos, word``; null lines give none."""
    return records.select(
        "partition", "offset",
        F.posexplode(space_tokens(lower_text(F.col("value")))).alias("pos", "word"),
    )


def word_counts(records: DataFrame) -> DataFrame:
    """``word, count`` over all records, repeats included."""
    words = records.select(F.explode(space_tokens(lower_text(F.col("value")))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_updates(records: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Each token with its word's running total right after it, in record order then position.

    The running count per word uses the two-level scan, so frequent words
    (and the empty token) are split across tasks by time bucket.
    """
    tokens = records.select(
        "timestamp", "partition", "offset",
        F.posexplode(space_tokens(lower_text(F.col("value")))).alias("pos", "word"))
    counted = running_aggregates(tokens, ["word"], [Running("count", "count")],
                                 order=("timestamp", "partition", "offset", "pos"), bucket_seconds=bucket_seconds)
    return counted.select("partition", "offset", "pos", "word", F.col("count").cast("bigint").alias("count"))


def distinct_word_estimate(records: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens.

    The sketch is merged from per-task partial sketches, so its memory does
    not grow with the input; ``relative_error`` is its standard deviation.
    """
    words = records.select(F.explode(space_tokens(lower_text(F.col("value")))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd=relative_error).cast("double").alias("distinct_words"))


def raw_line_records(lines: DataFrame) -> DataFrame:
    """Raw lines as keyless records, value unchanged, with the source position."""
    return lines_as_records(lines.select("value", "partition", "offset")).select("key", "value", "partition", "offset")


def whitespace_words(line: str | None) -> list[str]:
    """A caller-style one-to-many function: the line's words split on any white space."""
    return [] if line is None else line.split()


# Entry points -------------------------------------------------------------------------------

def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every lower-cased, space-separated token over all lines."""
    return word_counts(read_table(spark, root, TABLE))


def word_count_history(spark: SparkSession, root: str) -> DataFrame:
    """Each token with its word's running total right after it."""
    return word_count_updates(read_table(spark, root, TABLE))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each line's tokens with their position."""
    return line_tokens(read_table(spark, root, TABLE))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """An estimate of the number of distinct tokens, within a few percent."""
    return distinct_word_estimate(read_table(spark, root, TABLE))


def line_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines as keyless records with their source position."""
    return raw_line_records(read_table(spark, root, TABLE))


def custom_flat_map(spark: SparkSession, root: str,
                    fn: Callable[[Column], Column] | Callable[[str], list[str]] = whitespace_words,
                    python: bool = True) -> DataFrame:
    """Apply a caller's one-to-many function to every line (default: white-space words)."""
    return flat_map_values(read_table(spark, root, TABLE), fn, python=python)


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------
# DuckDB lower-cases U+0130 to a plain "i"; the full mapping gives "i" + U+0307, spelled out here.

_TOKENS = r"""
WITH lines AS (
  SELECT "partition", "offset", "timestamp", lower(replace(value, chr(304), 'i' || chr(775))) AS v
  FROM text_lines WHERE value IS NOT NULL
), arrays AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN v = '' THEN ['']
         WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(v, ' '), ' ') END AS words
  FROM lines
), tokens AS (
  SELECT "partition", "offset", "timestamp", CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos,
         unnest(words) AS word
  FROM arrays
)
"""

WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS count FROM tokens GROUP BY word"

TOKENIZE_LINES_SQL = _TOKENS + 'SELECT "partition", "offset", pos, word FROM tokens'

WORD_COUNT_HISTORY_SQL = _TOKENS + """
SELECT "partition", "offset", pos, word,
  count(*) OVER (PARTITION BY word ORDER BY "timestamp", "partition", "offset", pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM tokens
"""

LINE_RECORDS_SQL = 'SELECT CAST(NULL AS VARCHAR) AS key, value, "partition", "offset" FROM text_lines'
