"""JSON, numbers and times in text: what counts as one valid value and what does not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyledger.functions import json as J
from keyledger.functions.text import double_text
from keyledger.functions.time import zoned_text_to_instant
from keyledger.plans.customers import conform_customers
from keyledger.plans.profiles import once_changes
from keyledger.streaming.runner import drain


def test_only_whole_objects_are_objects(spark):
    good = ['{"a":1}', ' {"a":1}\n', '{"a":1,"a":2}', "{}"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1}]', '{"a":1},{"b":2}', "[1]", "42", "", '{"a":', None]
    df = J.with_parsed(spark.createDataFrame([(v,) for v in good + bad], "value string"))
    rows = df.select(J.is_object(F.col("value"), F.col("__doc")), J.long_at(F.col("__doc"), "$.a")).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r[1] for r in rows[:3]] == [1, 1, 2]


def test_numbers_are_cut_toward_zero_exactly(spark):
    cases = {"10000.999999999999999": 10000, "12345678901234567.5": 12345678901234567, "-0.5": 0, "-7.9": -7, "1e3": 1000,
             '"20000"': 20000, '"20000.7"': 20000, '"20000d"': None, '"0x1p20"': None, '"1\\n"': None, "true": None,
             "9223372036854775808": None}
    df = J.with_parsed(spark.createDataFrame([(f'{{"n":{v}}}',) for v in cases], "value string"))
    assert [r[0] for r in df.select(J.long_at(F.col("__doc"), "$.n")).collect()] == list(cases.values())


def test_a_line_feed_after_the_zone_is_no_time(spark):
    df = spark.createDataFrame([("2026-03-02 10:00:00 UTC",), ("2026-03-02 10:00:00 UTC\n",)], "t string")
    assert [r[0] is None for r in df.select(zoned_text_to_instant(F.col("t"))).collect()] == [False, True]


def test_sign_up_times_and_their_backfill(spark):
    # made-up customers
    record = ('{"first_name":"A","last_name":"B","age":3,"height":1.5,"weight":2,"customer_address":{"address":"x","city":"y",'
              '"postcode":1,"street":"z","type":"PO BOX"}%s}')
    values = [record % s for s in (',"signup_ts":1000000000000000', ',"signup_ts":"bad"', "")]
    records = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    reasons = [[r["reason"] is None for r in conform_customers(records, True, signup_backfill=b).orderBy("offset")
                .select("reason").collect()] for b in (None, F.lit("2026-01-01"))]
    assert reasons == [[True, False, False], [True, False, True]]


def test_codes_enter_and_leave_in_one_scan(spark):
    rows = [("a", 0, i, 100 - i) for i in range(5)] + [("b", 0, 9, 1), (None, 0, 10, 1)]
    df = spark.createDataFrame(rows, "countrycode string, partition int, offset long, t long")
    found = once_changes(df.withColumn("timestamp", F.timestamp_seconds("t")))
    assert {tuple(r) for r in found.collect()} == {("a", 0, 4, True), ("a", 0, 3, False), ("b", 0, 9, True)}


def test_an_unfinished_stream_raises(spark, scratch):
    import time

    stream = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = stream.writeStream.option("checkpointLocation", scratch).foreachBatch(lambda df, i: time.sleep(5))
    with pytest.raises(TimeoutError):
        drain(writer, 0.5)


def test_numbers_are_truncated_without_going_through_a_double(spark):
    """Numbers that a double would round up to 10001, and others at the edges."""
    nines = "9" * 45
    cases = {f"1.0000{nines}e4": 10000, f"10000.{nines}": 10000, "1e400": None, "-1.5E2": -150, "0.0e999": 0, "12e-1": 1,
             "9223372036854775807": 2**63 - 1, "9223372036854775807.5": 2**63 - 1, "9223372036854775808": None,
             "-9223372036854775808e0": -2**63, "123456789012345678.9e1": 1234567890123456789, "1e-99999999999": 0}
    texts = [(f'{{"t":"1e5 \\\\\\" 7","a":{{"n":{n}}}}}',) for n in cases] + [(f'{{"a":{{"n":"{n}"}}}}',) for n in cases]
    df = J.with_parsed(spark.createDataFrame(texts, "value string"))
    found = df.select(J.long_at(F.col("__doc"), "$.a.n", F.col("value"))).collect()
    assert [r[0] for r in found] == [*cases.values()] * 2


def test_doubles_are_written_with_the_fewest_digits(spark):
    cases = {2e23: "2.0E23", 8.41e21: "8.41E21", -2e23: "-2.0E23", 2.0**-44: "5.684341886080802E-14", 4.0: "4.0", 1e7: "1.0E7",
             0.1 + 0.2: "0.30000000000000004", float("nan"): "NaN", float("inf"): "Infinity"}
    df = spark.createDataFrame([(v,) for v in cases], "v double")
    assert [r[0] for r in df.select(double_text(F.col("v"))).collect()] == list(cases.values())
