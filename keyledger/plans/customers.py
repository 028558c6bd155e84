"""Fitting customer records to the flat (version 1) and nested (version 2) record schemas.

Version 1 has ``first_name, last_name`` (strings), ``age`` (a JSON integer
within 32 bits, not a string), ``height, weight`` (numbers, stored as 32-bit
floats) and ``automated_email`` (a boolean, true when absent, refused when
null).  Version 2 adds ``customer_emails`` (strings, ``[]`` when absent),
``customer_address`` (an object with string ``address, city, street``, a
``postcode`` that is an integer or a string, and a ``type`` from a fixed set)
and ``signup_ts`` (epoch milliseconds).

Every record is either accepted with typed columns or rejected with the first
rule it breaks, so accepted plus rejected always equals the input.  Reading a
mix of versions as version 2 needs a backfill for the address and the sign-up
time, which have no default; without one such records are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions import json as J
from keyledger.operators.latest import latest_by_key
from keyledger.sources.topics import read_table

TABLE = "customer_feed"

# The address types the version-2 schema allows, exact case.
ADDRESS_TYPES = ("PO BOX", "RESIDENTIAL", "ENTERPRISE")

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
# The epoch milliseconds that a timestamp holds: it counts microseconds in 64 bits.
MILLIS_MAX = (2 ** 63 - 1) // 1000
MILLIS_MIN = -MILLIS_MAX

V1_COLUMNS = ["first_name", "last_name", "age", "height", "weight", "automated_email"]
V2_COLUMNS = [*V1_COLUMNS, "customer_emails", "customer_address", "signup_ts"]

ADDRESS_TYPE = ("struct<address: string, city: string, postcode: struct<member0: int, member1: string>, "
                "street: string, type: string>")


def _int32(doc: Column, path: str) -> Column:
    value = F.when(J.kind(doc, path).isin(*J.INTEGER_KINDS), F.try_variant_get(doc, path, "bigint"))
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def _number_as_float(doc: Column, path: str) -> Column:
    return F.when(J.is_number_kind(J.kind(doc, path)), F.try_variant_get(doc, path, "float"))


def _typed_fields(doc: Column) -> list[Column]:
    """All typed fields plus flags that record why a field could not be read."""
    email_node = J.node(doc, "$.automated_email")
    emails_node = J.node(doc, "$.customer_emails")
    emails = F.try_variant_get(doc, "$.customer_emails", "array<variant>")
    emails_ok = F.when(emails_node.isNull(), F.lit(True)).otherwise(
        J.kind_of(emails_node).startswith("ARRAY")
        & F.forall(emails, lambda x: F.schema_of_variant(x) == "STRING"))
    emails_value = F.when(emails_node.isNull(), F.array().cast("array<string>")).when(
        emails_ok, F.transform(emails, lambda x: F.try_variant_get(x, "$", "string")))

    a = "$.customer_address"
    postcode_kind = J.kind(doc, f"{a}.postcode")
    member0 = _int32(doc, f"{a}.postcode")
    member1 = F.when(postcode_kind == "STRING", F.try_variant_get(doc, f"{a}.postcode", "string"))
    address_type = J.string_at(doc, f"{a}.type")
    address = F.struct(
        J.string_at(doc, f"{a}.address").alias("address"),
        J.string_at(doc, f"{a}.city").alias("city"),
        F.struct(member0.alias("member0"), member1.alias("member1")).alias("postcode"),
        J.string_at(doc, f"{a}.street").alias("street"),
        address_type.alias("type"),
    )
    signup = F.when(J.kind(doc, "$.signup_ts").isin(*J.INTEGER_KINDS),
                    F.try_variant_get(doc, "$.signup_ts", "bigint"))
    return [
        J.string_at(doc, "$.first_name").alias("first_name"),
        J.string_at(doc, "$.last_name").alias("last_name"),
        _int32(doc, "$.age").alias("age"),
        _number_as_float(doc, "$.height").alias("height"),
        _number_as_float(doc, "$.weight").alias("weight"),
        F.when(email_node.isNull(), F.lit(True))
        .when(J.kind_of(email_node) == "BOOLEAN", F.try_variant_get(email_node, "$", "boolean"))
        .alias("automated_email"),
        email_node.isNotNull().alias("__email_given"),
        emails_value.alias("customer_emails"),
        J.node(doc, a).isNotNull().alias("__address_given"),
        J.kind(doc, a).startswith("OBJECT").alias("__address_object"),
        address.alias("customer_address"),
        J.node(doc, "$.signup_ts").isNotNull().alias("__signup_given"),
        F.timestamp_millis(F.when(signup.between(MILLIS_MIN, MILLIS_MAX), signup)).alias("signup_ts"),
    ]


def conform_customers(records: DataFrame, nested: bool, address_backfill: Column | None = None,
                      signup_backfill: Column | None = None) -> DataFrame:
    """Typed columns and ``reason`` (null when accepted) for every record.

    ``nested`` applies the version-2 rules; ``address_backfill`` and
    ``signup_backfill`` supply the version-2 fields that have no default.
    """
    staged = J.with_parsed(records).select(
        "*", J.is_object(F.col("value"), F.col("__doc")).alias("__object"))
    typed = staged.select(*records.columns, "__object", *_typed_fields(F.col("__doc")))
    if nested and address_backfill is not None:
        typed = typed.withColumn("customer_address", F.when(F.col("__address_given"), F.col("customer_address"))
                                 .otherwise(address_backfill.cast(ADDRESS_TYPE)))
        typed = typed.withColumn("__address_given", F.lit(True))
        typed = typed.withColumn("__address_object", F.col("__address_object") | F.col("customer_address").isNotNull())
    if nested and signup_backfill is not None:
        typed = typed.withColumn("signup_ts", F.when(F.col("__signup_given"), F.col("signup_ts"))
                                 .otherwise(signup_backfill.cast("timestamp")))
        typed = typed.withColumn("__signup_given", F.lit(True))

    c = F.col
    reason = (F.when(c("value").isNull(), F.lit("null value"))
              .when(~c("__object"), F.lit("value is not a JSON object"))
              .when(c("first_name").isNull(), F.lit("first_name is missing or not a string"))
              .when(c("last_name").isNull(), F.lit("last_name is missing or not a string"))
              .when(c("age").isNull(), F.lit("age is missing or not a 32-bit JSON integer"))
              .when(c("height").isNull(), F.lit("height is missing or not a number"))
              .when(c("weight").isNull(), F.lit("weight is missing or not a number"))
              .when(c("automated_email").isNull(), F.lit("automated_email is null or not a boolean")))
    if nested:
        address = c("customer_address")
        reason = (reason
                  .when(c("customer_emails").isNull(), F.lit("customer_emails is not a list of strings"))
                  .when(~c("__address_given"), F.lit("customer_address is missing and has no default"))
                  .when(~c("__address_object"), F.lit("customer_address is not an object"))
                  .when(address["address"].isNull() | address["city"].isNull() | address["street"].isNull(),
                        F.lit("customer_address has a missing or non-string address, city or street"))
                  .when(address["postcode"]["member0"].isNull() & address["postcode"]["member1"].isNull(),
                        F.lit("postcode is neither a 32-bit integer nor a string"))
                  .when(~F.coalesce(address["type"].isin(*ADDRESS_TYPES), F.lit(False)),
                        F.lit("address type is not PO BOX, RESIDENTIAL or ENTERPRISE"))
                  .when(~c("__signup_given"), F.lit("signup_ts is missing and has no default"))
                  .when(c("signup_ts").isNull(), F.lit("signup_ts is not an integer of epoch milliseconds")))
    return typed.withColumn("reason", reason)


def accepted(conformed: DataFrame, nested: bool) -> DataFrame:
    cols = V2_COLUMNS if nested else V1_COLUMNS
    return conformed.where(F.col("reason").isNull()).select("partition", "offset", *cols)


def rejected(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "schema_version", "value", "reason")


def mailing_list(conformed: DataFrame) -> DataFrame:
    """Addresses whose latest accepted record allows automated mail, with the name on that record."""
    listed = conformed.where(F.col("reason").isNull()).select(
        F.explode(F.array_distinct("customer_emails")).alias("email"), "first_name", "last_name", "automated_email",
        "timestamp", "partition", "offset")
    return latest_by_key(listed, ["email"], ["first_name", "last_name", "automated_email"]).where(
        "automated_email").drop("automated_email")


# Entry points -------------------------------------------------------------------------------

def conform_customer_v1(spark: SparkSession, root: str) -> DataFrame:
    """Version-1 customer records fitted to the flat schema."""
    records = read_table(spark, root, TABLE).where(F.col("schema_version") == 1)
    return accepted(conform_customers(records, nested=False), nested=False)


def conform_customer_v2(spark: SparkSession, root: str) -> DataFrame:
    """Version-2 customer records fitted to the nested schema."""
    records = read_table(spark, root, TABLE).where(F.col("schema_version") == 2)
    return accepted(conform_customers(records, nested=True), nested=True)


def upgrade_customer_records(spark: SparkSession, root: str) -> DataFrame:
    """All customer records read as version 2, with no backfill."""
    return accepted(conform_customers(read_table(spark, root, TABLE), nested=True), nested=True)


def customer_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Customer records the version-2 upgrade refuses, with the reason."""
    return rejected(conform_customers(read_table(spark, root, TABLE), nested=True))


def customer_v1_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Version-1 records that do not fit the flat schema, with the reason."""
    records = read_table(spark, root, TABLE).where(F.col("schema_version") == 1)
    return rejected(conform_customers(records, nested=False)).drop("schema_version")


def marketing_email_list(spark: SparkSession, root: str) -> DataFrame:
    """The addresses that may receive marketing mail, by the latest record that lists each."""
    return mailing_list(conform_customers(read_table(spark, root, TABLE), nested=True))


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------

_CUSTOMERS = r"""
WITH src AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM customer_feed
), t AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(value, '$.first_name') END AS fn_t,
    CASE WHEN is_object THEN json_type(value, '$.last_name') END AS ln_t,
    CASE WHEN is_object THEN json_type(value, '$.age') END AS age_t,
    CASE WHEN is_object THEN json_type(value, '$.height') END AS h_t,
    CASE WHEN is_object THEN json_type(value, '$.weight') END AS w_t,
    CASE WHEN is_object THEN json_type(value, '$.automated_email') END AS ae_t,
    CASE WHEN is_object THEN json_type(value, '$.customer_emails') END AS em_t,
    CASE WHEN is_object THEN json_type(value, '$.customer_address') END AS ad_t,
    CASE WHEN is_object THEN json_type(value, '$.customer_address.address') END AS ad_a_t,
    CASE WHEN is_object THEN json_type(value, '$.customer_address.city') END AS ad_c_t,
    CASE WHEN is_object THEN json_type(value, '$.customer_address.street') END AS ad_s_t,
    CASE WHEN is_object THEN json_type(value, '$.customer_address.postcode') END AS pc_t,
    CASE WHEN is_object THEN json_type(value, '$.customer_address.type') END AS ty_t,
    CASE WHEN is_object THEN json_type(value, '$.signup_ts') END AS su_t
  FROM src
), v AS (
  SELECT *,
    CASE WHEN fn_t = 'VARCHAR' THEN json_extract_string(value, '$.first_name') END AS first_name,
    CASE WHEN ln_t = 'VARCHAR' THEN json_extract_string(value, '$.last_name') END AS last_name,
    CASE WHEN age_t IN ('UBIGINT', 'BIGINT')
      THEN TRY_CAST(json_extract_string(value, '$.age') AS INTEGER) END AS age,
    CASE WHEN h_t IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      THEN CAST(json_extract_string(value, '$.height') AS FLOAT) END AS height,
    CASE WHEN w_t IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      THEN CAST(json_extract_string(value, '$.weight') AS FLOAT) END AS weight,
    CASE WHEN ae_t IS NULL THEN true
         WHEN ae_t = 'BOOLEAN' THEN CAST(json_extract_string(value, '$.automated_email') AS BOOLEAN) END
      AS automated_email,
    CASE WHEN em_t IS NULL THEN []::VARCHAR[]
         WHEN em_t = 'ARRAY' AND coalesce(list_bool_and(list_transform(
              json_extract(value, '$.customer_emails[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
         THEN list_transform(json_extract(value, '$.customer_emails[*]'), lambda x: json_extract_string(x, '$'))
    END AS customer_emails,
    CASE WHEN pc_t IN ('UBIGINT', 'BIGINT')
      THEN TRY_CAST(json_extract_string(value, '$.customer_address.postcode') AS INTEGER) END AS pc0,
    CASE WHEN pc_t = 'VARCHAR' THEN json_extract_string(value, '$.customer_address.postcode') END AS pc1,
    CASE WHEN ty_t = 'VARCHAR' THEN json_extract_string(value, '$.customer_address.type') END AS addr_type,
    CASE WHEN su_t IN ('UBIGINT', 'BIGINT')
      THEN make_timestamptz(TRY_CAST(json_extract_string(value, '$.signup_ts') AS BIGINT) * 1000) END
      AS signup_ts
  FROM t
), r AS (
  SELECT *,
    {'address': CASE WHEN ad_a_t = 'VARCHAR' THEN json_extract_string(value, '$.customer_address.address') END,
     'city': CASE WHEN ad_c_t = 'VARCHAR' THEN json_extract_string(value, '$.customer_address.city') END,
     'postcode': {'member0': pc0, 'member1': pc1},
     'street': CASE WHEN ad_s_t = 'VARCHAR' THEN json_extract_string(value, '$.customer_address.street') END,
     'type': addr_type} AS customer_address,
    CASE WHEN value IS NULL THEN 'null value'
         WHEN NOT is_object THEN 'value is not a JSON object'
         WHEN first_name IS NULL THEN 'first_name is missing or not a string'
         WHEN last_name IS NULL THEN 'last_name is missing or not a string'
         WHEN age IS NULL THEN 'age is missing or not a 32-bit JSON integer'
         WHEN height IS NULL THEN 'height is missing or not a number'
         WHEN weight IS NULL THEN 'weight is missing or not a number'
         WHEN automated_email IS NULL THEN 'automated_email is null or not a boolean' END AS v1_reason
  FROM v
), customers AS (
  SELECT *,
    coalesce(v1_reason,
      CASE WHEN customer_emails IS NULL THEN 'customer_emails is not a list of strings'
           WHEN ad_t IS NULL THEN 'customer_address is missing and has no default'
           WHEN ad_t <> 'OBJECT' THEN 'customer_address is not an object'
           WHEN ad_a_t IS DISTINCT FROM 'VARCHAR' OR ad_c_t IS DISTINCT FROM 'VARCHAR'
             OR ad_s_t IS DISTINCT FROM 'VARCHAR'
             THEN 'customer_address has a missing or non-string address, city or street'
           WHEN pc0 IS NULL AND pc1 IS NULL THEN 'postcode is neither a 32-bit integer nor a string'
           WHEN addr_type IS NULL OR addr_type NOT IN ('PO BOX', 'RESIDENTIAL', 'ENTERPRISE')
             THEN 'address type is not PO BOX, RESIDENTIAL or ENTERPRISE'
           WHEN su_t IS NULL THEN 'signup_ts is missing and has no default'
           WHEN signup_ts IS NULL THEN 'signup_ts is not an integer of epoch milliseconds' END) AS v2_reason
  FROM r
)
"""

CONFORM_CUSTOMER_V1_SQL = _CUSTOMERS + """
SELECT "partition", "offset", first_name, last_name, age, height, weight, automated_email
FROM customers WHERE schema_version = 1 AND v1_reason IS NULL
"""

_V2_SELECT = """
SELECT "partition", "offset", first_name, last_name, age, height, weight, automated_email,
       customer_emails, customer_address, signup_ts
FROM customers WHERE v2_reason IS NULL
"""

CONFORM_CUSTOMER_V2_SQL = _CUSTOMERS + _V2_SELECT + " AND schema_version = 2"

UPGRADE_CUSTOMER_RECORDS_SQL = _CUSTOMERS + _V2_SELECT

CUSTOMER_RECORD_REJECTS_SQL = _CUSTOMERS + """
SELECT "partition", "offset", schema_version, value, v2_reason AS reason FROM customers WHERE v2_reason IS NOT NULL
"""

CUSTOMER_V1_REJECTS_SQL = _CUSTOMERS + """
SELECT "partition", "offset", value, v1_reason AS reason FROM customers WHERE schema_version = 1 AND v1_reason IS NOT NULL
"""

MARKETING_EMAIL_LIST_SQL = _CUSTOMERS + """
, listed AS (
  SELECT unnest(customer_emails) AS email, first_name, last_name, automated_email, "timestamp", "partition", "offset"
  FROM customers WHERE v2_reason IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS place
  FROM listed
)
SELECT email, first_name, last_name FROM ranked WHERE place = 1 AND automated_email
"""
