"""Driver locations: a typed stream over JSON whose field names vary in case.

The typed stream reads ``driverId, countryCode, city, driverName`` from the
top-level JSON object, matching field names ignoring case.  ``driverId`` takes
a JSON integer or a string holding one; the text columns take JSON strings.
A null value is a delete and a value that is not a JSON object is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions import json as J
from keyledger.operators.joins import left_join_table
from keyledger.operators.latest import compact_log, latest_by_key
from keyledger.plans import profiles
from keyledger.sources.topics import read_table

TABLE = "driver_feed"

# The typed columns and the JSON field each one reads (matched ignoring case).
TEXT_FIELDS = ("countryCode", "city", "driverName")


def typed_locations(records: DataFrame) -> DataFrame:
    """Typed columns for each record whose value is a JSON object; other columns of ``records`` kept."""
    parsed = J.with_parsed(records)
    objects = parsed.where(F.col("value").isNotNull() & J.is_object(F.col("value"), F.col("__doc")))
    fields = objects.select("*", J.object_fields(F.col("__doc")).alias("__fields"))
    typed = [J.value_to_strict_long(J.field_ignoring_case(F.col("__fields"), "driverId")).alias("driverId")]
    for name in TEXT_FIELDS:
        v = J.field_ignoring_case(F.col("__fields"), name)
        typed.append(F.when(J.kind_of(v) == "STRING", F.try_variant_get(v, "$", "string")).alias(name))
    return fields.select(*records.columns, *typed)


def location_rejects(records: DataFrame) -> DataFrame:
    """Non-null values that are not JSON objects, with the reason."""
    doc = F.col("__doc")
    reason = F.when(doc.isNull(), F.lit("malformed JSON")).otherwise(F.lit("value is not a JSON object"))
    return (J.with_parsed(records).where(F.col("value").isNotNull() & ~J.is_object(F.col("value"), doc))
            .select("partition", "offset", "value", reason.alias("reason")))


def latest_locations(records: DataFrame) -> DataFrame:
    """The typed last record per key; deleted keys and unreadable last values are absent."""
    last = latest_by_key(records.where(F.col("key").isNotNull()), ["key"], ["value"])
    return typed_locations(last).select("key", "driverId", *TEXT_FIELDS)


def drivers_per_country(latest: DataFrame, countries: DataFrame) -> DataFrame:
    """How many of the latest locations lie in each country, with its name where the table has one."""
    counts = latest.where(F.col("countryCode").isNotNull()).groupBy(F.col("countryCode").alias("countrycode")).agg(
        F.count(F.lit(1)).alias("drivers"))
    return left_join_table(counts, countries, "countrycode", "countrycode", ["countryname"]).select(
        "countrycode", "countryname", "drivers")


# Entry points -------------------------------------------------------------------------------

def driver_locations_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed driver locations from JSON whose field names vary in case."""
    return typed_locations(read_table(spark, root, TABLE)).select("driverId", *TEXT_FIELDS, "partition", "offset")


def driver_location_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Driver records whose value is not a JSON object, with the reason."""
    return location_rejects(read_table(spark, root, TABLE))


def driver_latest_location(spark: SparkSession, root: str) -> DataFrame:
    """The typed latest location per driver key; deleted keys absent."""
    return latest_locations(read_table(spark, root, TABLE))


def drivers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """How many drivers are in each country now, with the country's current name."""
    return drivers_per_country(driver_latest_location(spark, root), profiles.country_table(spark, root))


def compact_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The driver topic compacted: last record per key in each partition."""
    records = read_table(spark, root, TABLE).select("key", "value", "topic", "partition", "offset", "timestamp")
    return compact_log(records)


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------

_TYPED = r"""
WITH obj AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM driver_feed WHERE value IS NOT NULL
), entries AS (
  SELECT o."partition", o."offset", lower(k.key) AS lk, k.key AS fk, o.value
  FROM obj o, LATERAL (SELECT unnest(json_keys(o.value)) AS key) k WHERE o.is_object
), picked AS (
  SELECT "partition", "offset", lk, min(fk) AS fk, count(*) AS n FROM entries GROUP BY ALL
), vals AS (
  SELECT p."partition", p."offset", p.lk,
    json_type(json_extract(o.value, '$."' || p.fk || '"')) AS t,
    json_extract_string(o.value, '$."' || p.fk || '"') AS s
  FROM picked p JOIN obj o USING ("partition", "offset") WHERE p.n = 1
), typed AS (
  SELECT o."partition", o."offset", o.key,
    max(CASE WHEN v.lk = 'driverid' AND v.t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(v.s AS BIGINT)
             WHEN v.lk = 'driverid' AND v.t = 'VARCHAR' AND regexp_matches(v.s, '^-?[0-9]+$')
               THEN TRY_CAST(v.s AS BIGINT) END) AS driverId,
    max(CASE WHEN v.lk = 'countrycode' AND v.t = 'VARCHAR' THEN v.s END) AS countryCode,
    max(CASE WHEN v.lk = 'city' AND v.t = 'VARCHAR' THEN v.s END) AS city,
    max(CASE WHEN v.lk = 'drivername' AND v.t = 'VARCHAR' THEN v.s END) AS driverName
  FROM obj o LEFT JOIN vals v USING ("partition", "offset")
  WHERE o.is_object
  GROUP BY o."partition", o."offset", o.key
)
"""

DRIVER_LOCATIONS_TYPED_SQL = _TYPED + """
SELECT driverId, countryCode, city, driverName, "partition", "offset" FROM typed
"""

DRIVER_LOCATION_REJECTS_SQL = """
SELECT "partition", "offset", value,
  CASE WHEN json_valid(value) THEN 'value is not a JSON object' ELSE 'malformed JSON' END AS reason
FROM driver_feed
WHERE value IS NOT NULL AND NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
"""

_LATEST = _TYPED + """
, last AS (
  SELECT key, arg_max_null("offset", ("timestamp", "partition", "offset")) AS off,
         arg_max_null("partition", ("timestamp", "partition", "offset")) AS part
  FROM driver_feed WHERE key IS NOT NULL GROUP BY key
)
"""

DRIVER_LATEST_LOCATION_SQL = _LATEST + """
SELECT l.key, t.driverId, t.countryCode, t.city, t.driverName
FROM last l JOIN typed t ON t."partition" = l.part AND t."offset" = l.off
"""

DRIVERS_BY_COUNTRY_SQL = _LATEST + """
, names AS (
  SELECT countrycode, arg_max_null(countryname, ("timestamp", "offset")) AS countryname
  FROM country_changes GROUP BY countrycode
)
SELECT t.countryCode AS countrycode, any_value(n.countryname) AS countryname, count(*) AS drivers
FROM last l JOIN typed t ON t."partition" = l.part AND t."offset" = l.off
LEFT JOIN names n ON n.countrycode = t.countryCode
WHERE t.countryCode IS NOT NULL GROUP BY t.countryCode
"""

COMPACT_CHANGELOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM driver_feed WHERE key IS NOT NULL
) WHERE rn = 1 AND value IS NOT NULL
"""
