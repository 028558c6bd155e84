"""Favourite-colour counts: a latest-per-user table regrouped by colour.

Votes arrive as ``user,color`` text.  A vote is valid when the value has a
comma and its second field, lower-cased and not trimmed, is red, blue or
green; the user is the first field, exact case.  Invalid votes change nothing,
so a user's earlier colour stands.  Each user counts once, for the colour of
their last valid vote in record order, and a colour everyone left keeps a row
with count 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.text import delimited_field, lower_text
from keyledger.operators.custom import map_records
from keyledger.operators.latest import latest_by_key
from keyledger.operators.ordering import order_struct
from keyledger.operators.regroup import regroup_deltas, running_group_counts
from keyledger.sources.topics import read_table

TABLE = "color_votes"

# The colours a vote may name, in lower case.
ALLOWED_COLORS = ("red", "blue", "green")


def split_votes(records: DataFrame) -> DataFrame:
    """``user`` = field 0 and ``color`` = field 1 of the value, split on every comma, untouched."""
    return records.select("partition", "offset",
                          delimited_field(F.col("value"), 0).alias("user"),
                          delimited_field(F.col("value"), 1).alias("color"))


def clean_votes(records: DataFrame, allowed: tuple[str, ...] = ALLOWED_COLORS) -> DataFrame:
    """The cleaned vote topic: valid votes keyed by user with the colour lower-cased."""
    color = lower_text(delimited_field(F.col("value"), 1))
    return (records.where(F.col("value").contains(","))
            .select("partition", "offset", "timestamp",
                    delimited_field(F.col("value"), 0).alias("user"), color.alias("color"))
            .where(F.col("color").isin(*allowed)))


def vote_rejects(records: DataFrame) -> DataFrame:
    """Votes that cannot be read as user and colour at all, with a reason."""
    value = F.col("value")
    after_comma = value.substr(F.instr(value, ",") + 1, F.length(value))
    reason = (F.when(value.isNull(), F.lit("null value"))
              .when(~value.contains(","), F.lit("no comma between user and colour"))
              .when(after_comma == "", F.lit("nothing after the comma")))
    return records.select("partition", "offset", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def current_colors(clean: DataFrame) -> DataFrame:
    """Each user's colour from their last valid vote."""
    return latest_by_key(clean, ["user"], ["color"])


def color_counts(clean: DataFrame) -> DataFrame:
    """Users per current colour, with a zero row for colours that every voter left.

    One pass: per user, the colour of the last vote and the set of colours
    the user ever chose (at most the allowed colours, so the set is small);
    then per colour, users currently on it plus a zero for every colour seen.
    Both steps aggregate partially before their shuffle.
    """
    per_user = clean.groupBy("user").agg(
        F.max_by("color", order_struct()).alias("current"),
        F.collect_set("color").alias("seen"))
    marks = per_user.select(F.explode(F.array_union(
        F.array(F.struct(F.col("current").alias("color"), F.lit(1).alias("n"))),
        F.transform(F.array_remove("seen", F.col("current")),
                    lambda c: F.struct(c.alias("color"), F.lit(0).alias("n"))))).alias("m"))
    return marks.groupBy("m.color").agg(F.sum("m.n").cast("bigint").alias("count"))


def color_count_changes(clean: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Every change of a colour's count: subtract from the old colour (step 1), add to the new (step 2)."""
    deltas = regroup_deltas(clean, "user", "color", bucket_seconds=bucket_seconds)
    counted = running_group_counts(deltas, bucket_seconds=bucket_seconds)
    return counted.select("partition", "offset", F.col("step").cast("int").alias("step"),
                          F.col("delta_group").alias("color"), F.col("count").cast("bigint").alias("count"))


# Entry points -------------------------------------------------------------------------------

def favorite_color_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users per current favourite colour, keeping colours everyone left at zero."""
    return color_counts(clean_votes(read_table(spark, root, TABLE)))


def color_vote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Votes that cannot be read as user and colour, with the reason."""
    return vote_rejects(read_table(spark, root, TABLE))


def clean_color_votes(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned vote topic: valid votes keyed by user, colour lower-cased."""
    return clean_votes(read_table(spark, root, TABLE))


def current_color_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's colour from their last valid vote."""
    return current_colors(clean_votes(read_table(spark, root, TABLE)))


def color_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a colour's count, subtracting before adding on a switch."""
    return color_count_changes(clean_votes(read_table(spark, root, TABLE)))


def vote_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each vote split into raw user and colour fields."""
    return split_votes(read_table(spark, root, TABLE))


def custom_scalar_map(spark: SparkSession, root: str) -> DataFrame:
    """The vote job's own record functions, as caller-supplied Column functions.

    Keep values with a comma, key each record by its first field and lower-case the value.
    """
    return map_records(
        read_table(spark, root, TABLE),
        predicate=lambda v: v.contains(","),
        key=lambda v: delimited_field(v, 0),
        value=lambda v: lower_text(v),
    )


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------

_CLEAN = r"""
WITH fields AS (
  SELECT "partition", "offset", "timestamp", value,
    string_split(value, ',')[1] AS user, string_split(value, ',')[2] AS raw_color
  FROM color_votes WHERE value IS NOT NULL AND contains(value, ',')
), clean AS (
  SELECT "partition", "offset", "timestamp", user, lower(raw_color) AS color
  FROM fields WHERE lower(raw_color) IN ('red', 'blue', 'green')
)
"""

CLEAN_COLOR_VOTES_SQL = _CLEAN + 'SELECT "partition", "offset", "timestamp", user, color FROM clean'

CURRENT_COLOR_BY_USER_SQL = _CLEAN + """
SELECT user, arg_max(color, ("timestamp", "partition", "offset")) AS color FROM clean GROUP BY user
"""

FAVORITE_COLOR_COUNTS_SQL = _CLEAN + """
, cur AS (SELECT user, arg_max(color, ("timestamp", "partition", "offset")) AS color FROM clean GROUP BY user)
SELECT s.color, CAST(count(cur.user) AS BIGINT) AS count
FROM (SELECT DISTINCT color FROM clean) s LEFT JOIN cur ON cur.color = s.color
GROUP BY s.color
"""

COLOR_COUNT_CHANGELOG_SQL = _CLEAN + """
, prev AS (
  SELECT *, lag(color) OVER (PARTITION BY user ORDER BY "timestamp", "partition", "offset") AS previous
  FROM clean
), deltas AS (
  SELECT "partition", "offset", "timestamp", 1 AS step, previous AS color, -1 AS delta FROM prev
  WHERE previous IS NOT NULL
  UNION ALL
  SELECT "partition", "offset", "timestamp", 2 AS step, color, 1 AS delta FROM prev
)
SELECT "partition", "offset", CAST(step AS INTEGER) AS step, color,
  CAST(sum(delta) OVER (PARTITION BY color ORDER BY "timestamp", "partition", "offset", step
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM deltas
"""

COLOR_VOTE_REJECTS_SQL = """
SELECT "partition", "offset", value,
  CASE WHEN value IS NULL THEN 'null value'
       WHEN NOT contains(value, ',') THEN 'no comma between user and colour'
       ELSE 'nothing after the comma' END AS reason
FROM color_votes
WHERE value IS NULL OR NOT contains(value, ',') OR substr(value, strpos(value, ',') + 1) = ''
"""

VOTE_FIELDS_SQL = """
SELECT "partition", "offset", string_split(value, ',')[1] AS user, string_split(value, ',')[2] AS color
FROM color_votes
"""
