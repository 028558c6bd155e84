"""Account balances from JSON transaction records.

A transaction record's value is JSON ``{customerId, customerName,
transactionTimestamp, amount}``.  A record is accepted when both ids are JSON
strings, the amount is a number (fractions truncate toward zero) or a string
holding one, and the time is ``yyyy-MM-dd HH:mm:ss ZZZ`` with a known zone.
Everything else is set aside with a reason, so accepted plus rejected records
always equal the input.

Per customer the balance job keeps the name on the last record to arrive, the
number of records, the 64-bit sum of amounts and the greatest transaction time
(never before the epoch).  "Arrival" is the record order ``(timestamp,
partition, offset)``, not the payload time, so a late record still counts and
the reported time never moves back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions import json as J
from keyledger.functions.ids import record_id
from keyledger.functions.time import not_before_epoch, utc_text, zoned_text_to_instant
from keyledger.operators.fold import fold_by_key
from keyledger.operators.ordering import order_struct
from keyledger.operators.scan import Running, running_aggregates
from keyledger.sources.sinks import format_log_line
from keyledger.sources.topics import read_records, read_table

TABLE = "bank_transactions"


def classify_transactions(records: DataFrame) -> DataFrame:
    """Decode each record and say why it is refused (``reason`` null when accepted).

    Output: the envelope columns plus ``is_object``, ``customerId``,
    ``customerName``, ``amount`` (BIGINT), ``transactionTimestamp`` and ``reason``.
    """
    parsed = J.with_parsed(records)
    doc = parsed.select("*", J.is_object(F.col("value"), F.col("__doc")).alias("is_object"))
    time_text = J.string_at(F.col("__doc"), "$.transactionTimestamp")
    typed = doc.select(
        *records.columns, "is_object",
        J.string_at(F.col("__doc"), "$.customerId").alias("customerId"),
        J.string_at(F.col("__doc"), "$.customerName").alias("customerName"),
        J.long_at(F.col("__doc"), "$.amount", F.col("value")).alias("amount"),
        time_text.alias("__time_text"),
        zoned_text_to_instant(time_text).alias("transactionTimestamp"),
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~F.col("is_object") & J.beyond_limits(F.col("value")), F.lit(J.BEYOND_LIMITS))
        .when(~F.col("is_object"), F.lit("value is not a JSON object"))
        .when(F.col("customerId").isNull(), F.lit("customerId is missing or not a string"))
        .when(F.col("customerName").isNull(), F.lit("customerName is missing or not a string"))
        .when(F.col("amount").isNull(), F.lit("amount is missing or not a number"))
        .when(F.col("__time_text").isNull(), F.lit("transactionTimestamp is missing or not a string"))
        .when(F.col("transactionTimestamp").isNull(),
              F.lit("transactionTimestamp is not 'yyyy-MM-dd HH:mm:ss ZZZ' with a known zone"))
    )
    return typed.select(*records.columns, "is_object", "customerId", "customerName", "amount",
                        "transactionTimestamp", reason.alias("reason"))


def accepted_transactions(records: DataFrame) -> DataFrame:
    return classify_transactions(records).where(F.col("reason").isNull())


def transaction_rejects(records: DataFrame) -> DataFrame:
    """Refused records with their reason: the dead-letter table of the balance job."""
    return classify_transactions(records).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "value", "reason")


def typed_transactions(records: DataFrame) -> DataFrame:
    """One typed row per record whose value is a JSON object; unreadable fields are null."""
    return classify_transactions(records).where(F.col("is_object")).select(
        "partition", "offset", "key", "customerId", "customerName", "amount", "transactionTimestamp")


def balances(accepted: DataFrame) -> DataFrame:
    """Per-customer state from accepted transactions.

    A single grouped aggregate: Spark computes it partially on each map task,
    so a customer with a large share of the records does not load one task.
    """
    return accepted.groupBy("customerId").agg(
        F.max_by("customerName", order_struct()).alias("customerName"),
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("bigint").alias("balance"),
        not_before_epoch(F.max("transactionTimestamp")).alias("transactionTimestamp"),
    )


def balance_history_of(accepted: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The customer's state after each accepted record, using the skew-safe running scan."""
    running = running_aggregates(
        accepted.select("timestamp", "partition", "offset", "customerId", "customerName", "amount", "transactionTimestamp"),
        ["customerId"],
        [Running("count", "count"), Running("balance", "sum", "amount"),
         Running("latest", "max", "transactionTimestamp")],
        bucket_seconds=bucket_seconds,
    )
    return running.select(
        "partition", "offset", "customerId", "customerName", "count",
        F.col("balance").cast("bigint").alias("balance"),
        not_before_epoch(F.col("latest")).alias("transactionTimestamp"),
    )


def daily_statements(accepted: DataFrame) -> DataFrame:
    """Per customer and UTC day with a transaction: count, money in and out, and the balance at its end."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("transactionTimestamp") / 86_400_000_000).cast("int"))
    days = accepted.groupBy("customerId", day.alias("day")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.greatest("amount", F.lit(0))).alias("money_in"),
        F.sum(F.least("amount", F.lit(0))).alias("money_out"))
    so_far = Window.partitionBy("customerId").orderBy("day")  # one row a day
    return days.withColumn("closing_balance", F.sum(F.col("money_in") + F.col("money_out")).over(so_far))


def reconciled(accepted: DataFrame) -> DataFrame:
    """Customers with redelivered transactions: count and balance with and without the redeliveries.

    Records with the same key are one transaction, of which the first counts.  A
    key's records are added up per customer before they meet.
    """
    keyless = F.when(F.col("key").isNull(), F.struct("partition", "offset"))
    parts = accepted.withColumn("own", keyless).groupBy("key", "own", "customerId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.min(order_struct()).alias("first"),
        F.min_by("amount", order_struct()).alias("amount"))
    counts = F.col("first") == F.min("first").over(Window.partitionBy("key", "own"))
    return parts.withColumn("counts", counts).groupBy("customerId").agg(
        F.sum("n").alias("count"), F.sum("total").alias("balance"), F.count_if("counts").alias("true_count"),
        F.coalesce(F.sum(F.when(F.col("counts"), F.col("amount"))), F.lit(0)).cast("bigint").alias("true_balance"),
    ).where("count > true_count")


TOTALS = "customerId string, count long, balance long, transactionTimestamp timestamp"


def merge_totals(totals: DataFrame) -> DataFrame:
    """One row of ``TOTALS`` per customer from those of several sets of transactions."""
    return totals.groupBy("customerId").agg(F.sum("count").alias("count"), F.sum("balance").alias("balance"),
                                            F.max("transactionTimestamp").alias("transactionTimestamp"))


def continued_history(accepted: DataFrame, totals: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The customer's state after each accepted record, going on from the ``totals`` of earlier ones."""
    rows = accepted.select("timestamp", "partition", "offset", "customerId", "customerName", F.lit(1).cast("long").alias("__n"),
                           "amount", "transactionTimestamp")
    earlier = totals.join(rows.select("customerId").distinct(), "customerId", "left_semi").select(
        F.lit("0001-01-01").cast("timestamp").alias("timestamp"), F.lit(-1).alias("partition"),
        F.lit(-1).cast("long").alias("offset"), "customerId", F.lit("").alias("customerName"), F.col("count").alias("__n"),
        F.col("balance").alias("amount"), "transactionTimestamp")
    running = running_aggregates(
        rows.unionByName(earlier), ["customerId"],
        [Running("count", "sum", "__n"), Running("balance", "sum", "amount"), Running("latest", "max", "transactionTimestamp")],
        bucket_seconds=bucket_seconds)
    return running.where("partition >= 0").select(
        "partition", "offset", "customerId", "customerName", "count", F.col("balance").cast("bigint").alias("balance"),
        not_before_epoch(F.col("latest")).alias("transactionTimestamp"))


def balance_records(state: DataFrame) -> DataFrame:
    """The balance topic's records: key = customerId, value = the state as a JSON object."""
    value = F.to_json(F.struct(
        "customerName", "count", "balance", utc_text(F.col("transactionTimestamp")).alias("transactionTimestamp")))
    return state.select(F.col("customerId").alias("key"), value.alias("value"))


def rekeyed(records: DataFrame) -> DataFrame:
    """Records re-keyed by their customerId, value unchanged; records without one are left out."""
    doc = F.col("__doc")
    return (J.with_parsed(records)
            .select(J.string_at(doc, "$.customerId").alias("key"), "value", "partition", "offset",
                    J.is_object(F.col("value"), doc).alias("__obj"))
            .where(F.col("__obj") & F.col("key").isNotNull())
            .drop("__obj"))


# The balance fold written as a caller would write it: an accumulator, a fold over consecutive
# records and a merge of two consecutive runs.
BALANCE_ACCUMULATOR = "customerName string, count long, balance long, transactionTimestamp timestamp"
BALANCE_ZERO = {"customerName": None, "count": 0, "balance": 0, "transactionTimestamp": None}


def _latest(a, b):
    """The later of two instants given as datetime, numpy or pandas values; missing ones ignored."""
    a = None if a is None or pd.isna(a) else pd.Timestamp(a)
    b = None if b is None or pd.isna(b) else pd.Timestamp(b)
    if a is None or b is None:
        return b if a is None else a
    return max(a, b)


def fold_balance(acc: dict, rows: dict) -> dict:
    """Apply consecutive records (numpy columns, in arrival order) to a customer's balance."""
    n = len(rows["amount"])
    return {
        "customerName": rows["customerName"][-1] if n else acc["customerName"],
        "count": acc["count"] + n,
        "balance": acc["balance"] + int(rows["amount"].sum()),
        "transactionTimestamp": _latest(acc["transactionTimestamp"], rows["transactionTimestamp"].max() if n else None),
    }


def merge_balance(earlier: dict, later: dict) -> dict:
    return {
        "customerName": later["customerName"] if later["count"] else earlier["customerName"],
        "count": earlier["count"] + later["count"],
        "balance": earlier["balance"] + later["balance"],
        "transactionTimestamp": _latest(earlier["transactionTimestamp"], later["transactionTimestamp"]),
    }


def folded_balances(accepted: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The balance state through the general ordered fold (``fold_by_key``)."""
    cols = accepted.select("customerId", "customerName", "amount", "transactionTimestamp",
                           "timestamp", "partition", "offset")
    state = fold_by_key(cols, ["customerId"], BALANCE_ACCUMULATOR, BALANCE_ZERO, fold_balance, merge_balance,
                        bucket_seconds=bucket_seconds)
    return state.select("customerId", "customerName", "count", "balance",
                        not_before_epoch(F.col("transactionTimestamp")).alias("transactionTimestamp"))


# Entry points -------------------------------------------------------------------------------

def bank_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: last name to arrive, record count, 64-bit balance and latest transaction time."""
    return balances(accepted_transactions(read_table(spark, root, TABLE)))


def custom_fold_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The balance state computed with the general ordered fold, as a caller would write it."""
    return folded_balances(accepted_transactions(read_table(spark, root, TABLE)))


def parse_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed transaction fields for every record whose value is a JSON object."""
    return typed_transactions(read_table(spark, root, TABLE))


def bank_transaction_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records the balance job refuses, with the reason: its dead-letter table."""
    return transaction_rejects(read_table(spark, root, TABLE))


def balance_json_records(spark: SparkSession, root: str) -> DataFrame:
    """The balance topic's records: customerId as key and the state as a JSON value."""
    return balance_records(bank_balance(spark, root))


def balance_history(spark: SparkSession, root: str) -> DataFrame:
    """The customer's state after each accepted transaction, in record order."""
    return balance_history_of(accepted_transactions(read_table(spark, root, TABLE)))


def rekey_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction records keyed by their customerId, so a customer's records land together."""
    return rekeyed(read_table(spark, root, TABLE))


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's daily statements."""
    return daily_statements(accepted_transactions(read_table(spark, root, TABLE)))


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The accounts that redelivered transactions have distorted, with the balance they should have."""
    return reconciled(accepted_transactions(read_table(spark, root, TABLE)))


def record_ids(spark: SparkSession, root: str) -> DataFrame:
    """A stable unique id for every record, the same on every rerun."""
    df = read_table(spark, root, TABLE)
    return df.select("partition", "offset", record_id("topic", "partition", "offset").alias("record_id"))


def record_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the topic as stored, key and value as text, for inspection or replay."""
    return read_records(spark, root, TABLE).select("key", "value", "partition", "offset", "timestamp")


def record_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each record formatted as a consumer's log text."""
    df = read_table(spark, root, TABLE)
    return df.select("partition", "offset",
                     format_log_line(F.col("key"), F.col("value"), F.col("partition"), F.col("offset")).alias("line"))


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------

PARSED_TRANSACTIONS = r"""
WITH src AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM bank_transactions
), fields AS (
  SELECT *,
    CASE WHEN is_object AND json_type(value, '$.customerId') = 'VARCHAR'
         THEN json_extract_string(value, '$.customerId') END AS customerId,
    CASE WHEN is_object AND json_type(value, '$.customerName') = 'VARCHAR'
         THEN json_extract_string(value, '$.customerName') END AS customerName,
    CASE WHEN is_object THEN json_type(value, '$.amount') END AS amount_type,
    CASE WHEN is_object THEN json_extract_string(value, '$.amount') END AS amount_text,
    CASE WHEN is_object AND json_type(value, '$.transactionTimestamp') = 'VARCHAR'
         THEN json_extract_string(value, '$.transactionTimestamp') END AS time_text
  FROM src
), typed AS (
  SELECT *,
    CASE WHEN amount_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(amount_text AS BIGINT)
         WHEN amount_type = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(amount_text AS DOUBLE)) AS BIGINT)
         WHEN amount_type = 'VARCHAR' AND regexp_matches(amount_text, '^\s*[+-]?[0-9]+\s*$')
           THEN TRY_CAST(amount_text AS BIGINT)
         WHEN amount_type = 'VARCHAR' THEN TRY_CAST(trunc(TRY_CAST(amount_text AS DOUBLE)) AS BIGINT)
    END AS amount,
    CASE WHEN regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z]+$')
      THEN (try_strptime(substr(time_text, 1, 19), '%Y-%m-%d %H:%M:%S') - to_hours(
        CASE substr(time_text, 21)
          WHEN 'UTC' THEN 0 WHEN 'GMT' THEN 0 WHEN 'EST' THEN -5 WHEN 'EDT' THEN -4
          WHEN 'CST' THEN -6 WHEN 'CDT' THEN -5 WHEN 'MST' THEN -7 WHEN 'MDT' THEN -6
          WHEN 'PST' THEN -8 WHEN 'PDT' THEN -7 WHEN 'CET' THEN 1 WHEN 'CEST' THEN 2 END))
    END AS local_utc
  FROM fields
), parsed AS (
  SELECT *, timezone('UTC', local_utc) AS transactionTimestamp,
    customerId IS NOT NULL AND customerName IS NOT NULL AND amount IS NOT NULL AND local_utc IS NOT NULL
      AS accepted
  FROM typed
)
"""

ACCOUNT_STATEMENTS_SQL = PARSED_TRANSACTIONS + """
, days AS (
  SELECT customerId, CAST(local_utc AS DATE) AS day, count(*) AS count,
    CAST(sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS BIGINT) AS money_in,
    CAST(sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS BIGINT) AS money_out, sum(amount) AS change
  FROM parsed WHERE accepted GROUP BY ALL
)
SELECT customerId, day, count, money_in, money_out,
  CAST(sum(change) OVER (PARTITION BY customerId ORDER BY day) AS BIGINT) AS closing_balance
FROM days
"""

BALANCE_RECONCILIATION_SQL = PARSED_TRANSACTIONS + """
, placed AS (
  SELECT *, key IS NULL OR row_number() OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") = 1 AS counts
  FROM parsed WHERE accepted
)
SELECT customerId, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance, count(*) FILTER (WHERE counts) AS true_count,
  CAST(coalesce(sum(amount) FILTER (WHERE counts), 0) AS BIGINT) AS true_balance
FROM placed GROUP BY customerId HAVING NOT bool_and(counts)
"""

PARSE_TRANSACTIONS_SQL = PARSED_TRANSACTIONS + """
SELECT "partition", "offset", key, customerId, customerName, amount, transactionTimestamp
FROM parsed WHERE is_object
"""

TRANSACTION_REJECTS_SQL = PARSED_TRANSACTIONS + """
SELECT "partition", "offset", value,
  CASE WHEN value IS NULL THEN 'null value'
       WHEN NOT is_object THEN 'value is not a JSON object'
       WHEN customerId IS NULL THEN 'customerId is missing or not a string'
       WHEN customerName IS NULL THEN 'customerName is missing or not a string'
       WHEN amount IS NULL THEN 'amount is missing or not a number'
       WHEN time_text IS NULL THEN 'transactionTimestamp is missing or not a string'
       ELSE 'transactionTimestamp is not ''yyyy-MM-dd HH:mm:ss ZZZ'' with a known zone' END AS reason
FROM parsed WHERE NOT accepted
"""

BANK_BALANCE_SQL = PARSED_TRANSACTIONS + """
SELECT customerId,
       arg_max(customerName, ("timestamp", "partition", "offset")) AS customerName,
       count(*) AS count,
       CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(transactionTimestamp), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS transactionTimestamp
FROM parsed WHERE accepted
GROUP BY customerId
"""

BALANCE_HISTORY_SQL = PARSED_TRANSACTIONS + """
SELECT "partition", "offset", customerId, customerName,
  count(*) OVER w AS count,
  CAST(sum(amount) OVER w AS BIGINT) AS balance,
  greatest(max(transactionTimestamp) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS transactionTimestamp
FROM parsed WHERE accepted
WINDOW w AS (PARTITION BY customerId ORDER BY "timestamp", "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BALANCE_JSON_RECORDS_SQL = PARSED_TRANSACTIONS + """
, state AS (
  SELECT customerId,
         arg_max(customerName, ("timestamp", "partition", "offset")) AS customerName,
         count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
         greatest(max(transactionTimestamp), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ts
  FROM parsed WHERE accepted GROUP BY customerId
)
SELECT customerId AS key,
       json_object('customerName', customerName, 'count', count, 'balance', balance,
                   'transactionTimestamp', strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') || ' UTC')::VARCHAR
         AS value
FROM state
"""

REKEY_TRANSACTIONS_SQL = r"""
SELECT json_extract_string(value, '$.customerId') AS key, value, "partition", "offset"
FROM bank_transactions
WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                AND json_type(value, '$.customerId') = 'VARCHAR' ELSE false END
"""

RECORD_SCAN_SQL = """
SELECT CAST(key AS VARCHAR) AS key, CAST(value AS VARCHAR) AS value, "partition", "offset", "timestamp"
FROM bank_transactions
"""

RECORD_LOG_LINES_SQL = """
SELECT "partition", "offset",
  'Key:' || coalesce(key, 'null') || chr(10) || 'Value:' || coalesce(value, 'null') || chr(10) ||
  'Partition:' || CAST("partition" AS VARCHAR) || chr(10) || 'Offset:' || CAST("offset" AS VARCHAR) || chr(10)
    AS line
FROM bank_transactions
"""

# The general fold computes the balance state, so it answers to the same statement.
FOLDED_BALANCES_SQL = BANK_BALANCE_SQL
