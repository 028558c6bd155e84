"""Bank transactions joined with the changelog of the bank's customers.

The changelog holds ``customerId, customerName, customerLocation``; a null name
deletes the customer.  It grows with the bank, so nothing here broadcasts it.
Transactions are those that the balance job accepts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.time import not_before_epoch, utc_text
from keyledger.operators.joins import asof_from_changelog
from keyledger.operators.latest import latest_by_key
from keyledger.plans import bank
from keyledger.sources.topics import read_table

CHANGES = "customer_changes"


def registered_customers(changes: DataFrame) -> DataFrame:
    """Each customer's current name and location; deleted customers are absent."""
    latest = latest_by_key(changes, ["customerId"], ["customerName", "customerLocation"])
    return latest.where(F.col("customerName").isNotNull())


def accounts(accepted: DataFrame, changes: DataFrame) -> DataFrame:
    """Every registered customer with their balance; zeros and the epoch for those without transactions."""
    state = bank.balances(accepted).drop("customerName")
    return registered_customers(changes).join(state, "customerId", "left").select(
        "customerId", "customerName", "customerLocation",
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
        F.coalesce("balance", F.lit(0).cast("bigint")).alias("balance"),
        F.coalesce("transactionTimestamp", F.timestamp_seconds(F.lit(0))).alias("transactionTimestamp"))


FACTS = ("timestamp", "partition", "offset", "customerId", "customerName", "amount", "transactionTimestamp")


def moves(changes: DataFrame) -> DataFrame:
    """Each customer's location after each change; null once the customer is deleted."""
    location = F.when(F.col("customerName").isNotNull(), F.col("customerLocation"))
    return changes.select("customerId", "timestamp", "partition", "offset", location.alias("customerLocation"))


def with_location(accepted: DataFrame, changes: DataFrame) -> DataFrame:
    """Each transaction with the location its customer had when the record arrived."""
    return asof_from_changelog(accepted.select(*FACTS), moves(changes), "customerId", "customerLocation").drop("timestamp")


def totals_by_location(located: DataFrame) -> DataFrame:
    """Count, balance and latest time per location; transactions without a location are left out."""
    return located.where(F.col("customerLocation").isNotNull()).groupBy("customerLocation").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("bigint").alias("balance"),
        not_before_epoch(F.max("transactionTimestamp")).alias("transactionTimestamp"))


def location_records(totals: DataFrame) -> DataFrame:
    """The location topic's records: key = location, value = its totals as a JSON object."""
    value = F.to_json(F.struct("count", "balance", utc_text(F.col("transactionTimestamp")).alias("transactionTimestamp")))
    return totals.select(F.col("customerLocation").alias("key"), value.alias("value"))


# Entry points -------------------------------------------------------------------------------

def customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every registered customer's current name, location and balance."""
    return accounts(bank.accepted_transactions(read_table(spark, root, bank.TABLE)), read_table(spark, root, CHANGES))


def transactions_with_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted transaction with its customer's location at that time; later moves never revise it."""
    located = with_location(bank.accepted_transactions(read_table(spark, root, bank.TABLE)),
                            read_table(spark, root, CHANGES))
    return located.select("partition", "offset", "customerId", "customerName", "amount", "transactionTimestamp",
                          "customerLocation")


def location_balances(spark: SparkSession, root: str) -> DataFrame:
    """Totals per location, each transaction counted where its customer lived when it arrived."""
    return totals_by_location(transactions_with_customer(spark, root))


# The same results stated in SQL (DuckDB), which the tests compare with the plans -----------

CUSTOMER_ACCOUNTS_SQL = bank.PARSED_TRANSACTIONS + """
, registered AS (
  SELECT customerId, arg_max({'name': customerName, 'place': customerLocation}, ("timestamp", "partition", "offset")) AS c
  FROM customer_changes GROUP BY customerId
), state AS (
  SELECT customerId, count(*) AS n, sum(amount) AS total, max(transactionTimestamp) AS latest
  FROM parsed WHERE accepted GROUP BY customerId
)
SELECT r.customerId, r.c.name AS customerName, r.c.place AS customerLocation, coalesce(n, 0) AS count,
  CAST(coalesce(total, 0) AS BIGINT) AS balance,
  greatest(latest, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS transactionTimestamp
FROM registered r LEFT JOIN state s ON r.customerId = s.customerId
WHERE r.c.name IS NOT NULL
"""

_LOCATED = bank.PARSED_TRANSACTIONS + """
, places AS (
  SELECT customerId, "timestamp", arg_max({'name': customerName, 'place': customerLocation}, ("partition", "offset")) AS c
  FROM customer_changes GROUP BY customerId, "timestamp"
), located AS (
  SELECT p."partition", p."offset", p.customerId, p.customerName, p.amount, p.transactionTimestamp,
    CASE WHEN s.c.name IS NOT NULL THEN s.c.place END AS customerLocation
  FROM (SELECT * FROM parsed WHERE accepted) p
  ASOF LEFT JOIN places s ON p.customerId = s.customerId AND p."timestamp" >= s."timestamp"
)
"""

TRANSACTIONS_WITH_CUSTOMER_SQL = _LOCATED + "SELECT * FROM located"

LOCATION_BALANCES_SQL = _LOCATED + """
SELECT customerLocation, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
  greatest(max(transactionTimestamp), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS transactionTimestamp
FROM located WHERE customerLocation IS NOT NULL GROUP BY customerLocation
"""
