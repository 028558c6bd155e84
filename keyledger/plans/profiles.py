"""User profiles: descriptions, rating bands, country codes and country enrichment.

Profiles are ``firstname, lastname, countrycode, rating`` records.  The
country table comes from a changelog of ``countrycode, countryname`` where a
null name deletes the code; it is small and does not grow with the profile
stream, so enrichment broadcasts it after checking its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions.text import double_text, upper_text
from keyledger.operators.joins import asof_left_join, left_join_table, validity_ranges
from keyledger.operators.latest import first_by_key, table_from_changelog
from keyledger.sources.topics import read_table

PROFILES = "user_profiles"
COUNTRIES = "country_changes"
CHANGE_ORDER = ("timestamp", "offset")

# Rating bands: below POOR_BELOW is Poor, POOR_BELOW..GOOD_UP_TO inclusive is Good, the rest Excellent.
POOR_BELOW = 2.5
GOOD_UP_TO = 4.2


def rating_band(rating: Column) -> Column:
    """Poor, Good or Excellent; null and NaN fall through to Excellent."""
    return (F.when(rating < POOR_BELOW, F.lit("Poor"))
            .when((rating >= POOR_BELOW) & (rating <= GOOD_UP_TO), F.lit("Good"))
            .otherwise(F.lit("Excellent")))


def description(first: Column, last: Column, code: Column, rating: Column) -> Column:
    """``<first> <LAST> from <code> has a rating of <rating> stars. <band>``; null if any input is null."""
    return F.concat(first, F.lit(" "), upper_text(last), F.lit(" from "), code,
                    F.lit(" has a rating of "), double_text(rating), F.lit(" stars. "), rating_band(rating))


def describe_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.select("partition", "offset",
                           description(F.col("firstname"), F.col("lastname"), F.col("countrycode"),
                                       F.col("rating")).alias("description"))


def ratings_by_country(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Per country code: its current name, profiles in all and in each band, and the mean of the usable ratings."""
    rating = F.col("rating")
    band = rating_band(rating)
    finite = F.when(~F.isnan(rating) & (F.abs(rating) != float("inf")), rating)
    counted = profiles.where(F.col("countrycode").isNotNull()).groupBy("countrycode").agg(
        F.count(F.lit(1)).alias("profiles"), *(F.count_if(band == b).alias(b.lower()) for b in ("Poor", "Good", "Excellent")),
        F.avg(finite).alias("mean_rating"))
    names = table_from_changelog(changes, ["countrycode"], "countryname", CHANGE_ORDER)
    return counted.join(names, "countrycode", "left").select(
        "countrycode", "countryname", "profiles", "poor", "good", "excellent", "mean_rating")


def codes_seen_once(profiles: DataFrame) -> DataFrame:
    """Codes that occur in exactly one record (exact text; nulls ignored)."""
    return (profiles.where(F.col("countrycode").isNotNull()).groupBy("countrycode")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1).select("countrycode"))


def first_sightings(profiles: DataFrame) -> DataFrame:
    """Each code once, with the position and time of its first record."""
    first = first_by_key(profiles.where(F.col("countrycode").isNotNull()), ["countrycode"],
                         ["partition", "offset", "timestamp"])
    return first.select("countrycode", F.col("partition").alias("first_partition"),
                        F.col("offset").alias("first_offset"), F.col("timestamp").alias("first_timestamp"))


def once_changes(profiles: DataFrame) -> DataFrame:
    """When each code enters the seen-once table (first record) and leaves it (second record).

    Only a code's first two records matter.  Spark drops later ones before the
    shuffle, so a frequent code sends two records from each task.
    """
    order = Window.partitionBy("countrycode").orderBy("timestamp", "partition", "offset")
    ranked = profiles.where(F.col("countrycode").isNotNull()).withColumn("__place", F.row_number().over(order))
    return ranked.where(F.col("__place") <= 2).select(
        "countrycode", "partition", "offset", (F.col("__place") == 1).alias("in_result"))


def country_table_of(changes: DataFrame) -> DataFrame:
    """The latest name per code; codes whose last change deletes them are absent."""
    return table_from_changelog(changes, ["countrycode"], "countryname", CHANGE_ORDER)


def name_validity(changes: DataFrame) -> DataFrame:
    """``[valid_from, valid_to)`` of each named version of a code, for as-of lookups."""
    ranges = validity_ranges(changes, "countrycode", "countryname", order=CHANGE_ORDER)
    return ranges.where(F.col("countryname").isNotNull()).select(
        "countrycode", "countryname", "valid_from", "valid_to", "offset")


def with_current_country(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    joined = left_join_table(profiles, country_table_of(changes), "countrycode", "countrycode", ["countryname"])
    return joined.select("partition", "offset", "firstname", "lastname",
                         F.col("__tk").alias("countrycode"), "countryname")


def with_country_asof(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Each profile with the name its code had at the profile's time; a change at that instant counts."""
    joined = asof_left_join(profiles, name_validity(changes), "countrycode", "countrycode", "timestamp",
                            ["countryname"])
    return joined.select("partition", "offset", "firstname", "lastname",
                         F.col("__rk").alias("countrycode"), "countryname")


# Entry points -------------------------------------------------------------------------------

def profile_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """A one-line description of each profile with its rating band."""
    return describe_profiles(read_table(spark, root, PROFILES))


def rating_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's rating with its band: Poor, Good or Excellent."""
    df = read_table(spark, root, PROFILES)
    return df.select("partition", "offset", "rating", rating_band(F.col("rating")).alias("band"))


def profile_text_parts(spark: SparkSession, root: str) -> DataFrame:
    """Upper-cased last names and rating text, the parts of a description."""
    df = read_table(spark, root, PROFILES)
    return df.select("partition", "offset", upper_text(F.col("lastname")).alias("lastname_upper"),
                     double_text(F.col("rating")).alias("rating_text"))


def distinct_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Country codes seen in exactly one profile record."""
    return codes_seen_once(read_table(spark, root, PROFILES))


def first_seen_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each country code once, with the position and time of its first record."""
    return first_sightings(read_table(spark, root, PROFILES))


def country_code_once_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each code enters and leaves the seen-once table."""
    return once_changes(read_table(spark, root, PROFILES))


def country_table(spark: SparkSession, root: str) -> DataFrame:
    """The country table: latest name per code, deleted codes absent."""
    return country_table_of(read_table(spark, root, COUNTRIES))


def country_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Profiles, rating bands and mean rating of each country, with its current name."""
    return ratings_by_country(read_table(spark, root, PROFILES), read_table(spark, root, COUNTRIES))


def country_name_validity(spark: SparkSession, root: str) -> DataFrame:
    """Validity ranges of each country name, for as-of lookups."""
    return name_validity(read_table(spark, root, COUNTRIES))


def profiles_with_country(spark: SparkSession, root: str) -> DataFrame:
    """Each profile with its country's current name (left join)."""
    return with_current_country(read_table(spark, root, PROFILES), read_table(spark, root, COUNTRIES))


def profiles_with_country_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each profile with its country's name as of the profile's time."""
    return with_country_asof(read_table(spark, root, PROFILES), read_table(spark, root, COUNTRIES))


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------
# DuckDB renders doubles and maps some letters differently from the full Unicode mapping, so the
# statements spell out Java-style number text (NaN, scientific from 1e7) and the upper case of ß.

_RATING_TEXT = """
CASE WHEN rating IS NULL THEN NULL
     WHEN isnan(rating) THEN 'NaN'
     WHEN abs(rating) >= 1e7 THEN
       CAST(rating / pow(10, floor(log10(abs(rating)))) AS VARCHAR) || 'E' ||
       CAST(CAST(floor(log10(abs(rating))) AS INTEGER) AS VARCHAR)
     ELSE CAST(rating AS VARCHAR) END
"""

_BAND = """
CASE WHEN rating < 2.5 THEN 'Poor' WHEN rating >= 2.5 AND rating <= 4.2 THEN 'Good' ELSE 'Excellent' END
"""

# Letters whose full upper case is two or three letters: ß and the Latin ligatures.
_UPPER_LAST = """upper(replace(replace(replace(replace(replace(replace(replace(replace(lastname,
  'ß', 'SS'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST'))"""

PROFILE_DESCRIPTIONS_SQL = f"""
SELECT "partition", "offset",
  firstname || ' ' || {_UPPER_LAST} || ' from ' || countrycode || ' has a rating of ' ||
  ({_RATING_TEXT}) || ' stars. ' || ({_BAND}) AS description
FROM user_profiles
"""

RATING_BANDS_SQL = f'SELECT "partition", "offset", rating, ({_BAND}) AS band FROM user_profiles'

PROFILE_TEXT_PARTS_SQL = f"""
SELECT "partition", "offset", {_UPPER_LAST} AS lastname_upper, ({_RATING_TEXT}) AS rating_text FROM user_profiles
"""

DISTINCT_COUNTRY_CODES_SQL = """
SELECT countrycode FROM user_profiles WHERE countrycode IS NOT NULL GROUP BY countrycode HAVING count(*) = 1
"""

FIRST_SEEN_DISTINCT_SQL = """
SELECT countrycode,
  arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
  arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
  min("timestamp") AS first_timestamp
FROM user_profiles WHERE countrycode IS NOT NULL GROUP BY countrycode
"""

COUNTRY_CODE_ONCE_CHANGES_SQL = """
WITH n AS (
  SELECT countrycode, "partition", "offset",
    row_number() OVER (PARTITION BY countrycode ORDER BY "timestamp", "partition", "offset") AS n
  FROM user_profiles WHERE countrycode IS NOT NULL
)
SELECT countrycode, "partition", "offset", n = 1 AS in_result FROM n WHERE n <= 2
"""

_COUNTRY_TABLE = """
WITH latest AS (
  SELECT countrycode, arg_max_null(countryname, ("timestamp", "offset")) AS countryname
  FROM country_changes GROUP BY countrycode
), country AS (SELECT * FROM latest WHERE countryname IS NOT NULL)
"""

COUNTRY_TABLE_SQL = _COUNTRY_TABLE + "SELECT countrycode, countryname FROM country"

PROFILES_WITH_COUNTRY_SQL = _COUNTRY_TABLE + """
SELECT p."partition", p."offset", p.firstname, p.lastname, c.countrycode, c.countryname
FROM user_profiles p LEFT JOIN country c ON p.countrycode = c.countrycode
"""

COUNTRY_NAME_VALIDITY_SQL = """
SELECT countrycode, countryname, valid_from, valid_to, "offset" FROM (
  SELECT countrycode, countryname, "timestamp" AS valid_from,
    lead("timestamp") OVER (PARTITION BY countrycode ORDER BY "timestamp", "offset") AS valid_to, "offset"
  FROM country_changes
) WHERE countryname IS NOT NULL
"""

PROFILES_WITH_COUNTRY_ASOF_SQL = """
WITH changes AS (SELECT * FROM country_changes),
matched AS (
  SELECT p."partition", p."offset", p.firstname, p.lastname,
    (SELECT arg_max_null(c.countryname, (c."timestamp", c."offset")) FROM changes c
      WHERE c.countrycode = p.countrycode AND c."timestamp" <= p."timestamp") AS countryname
  FROM user_profiles p
)
SELECT m."partition", m."offset", m.firstname, m.lastname,
  CASE WHEN m.countryname IS NOT NULL THEN p.countrycode END AS countrycode, m.countryname
FROM matched m JOIN user_profiles p ON p."partition" = m."partition" AND p."offset" = m."offset"
"""

COUNTRY_RATINGS_SQL = f"""
WITH names AS (
  SELECT countrycode, arg_max({{'name': countryname}}, ("timestamp", "offset")).name AS countryname
  FROM country_changes GROUP BY countrycode
), banded AS (SELECT countrycode, rating, ({_BAND}) AS band FROM user_profiles WHERE countrycode IS NOT NULL)
SELECT b.countrycode, any_value(countryname) AS countryname, count(*) AS profiles,
  count(*) FILTER (WHERE band = 'Poor') AS poor, count(*) FILTER (WHERE band = 'Good') AS good,
  count(*) FILTER (WHERE band = 'Excellent') AS excellent, avg(rating) FILTER (WHERE isfinite(rating)) AS mean_rating
FROM banded b LEFT JOIN names n ON b.countrycode = n.countrycode GROUP BY b.countrycode
"""
