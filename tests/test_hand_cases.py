"""Hand-derived cases for the edge rules, on small rows built here (including odd ones)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from keyledger.plans import bank, bulk, colors, customers, drivers, profiles, words

ENVELOPE = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def _ts(seconds: int) -> datetime:
    return datetime.fromtimestamp(1_780_000_000 + seconds, tz=timezone.utc).replace(tzinfo=None)


def records(spark, values, keys=None, topic="t"):
    rows = [((keys[i] if keys else None), v, topic, 0, i, _ts(i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_space_tokens_follow_java_split(spark):
    df = records(spark, ["Hello hello world", " a  b ", "", "   ", "x\ty", None])
    got = {r["word"]: r["count"] for r in words.word_counts(df).collect()}
    assert got == {"": 3, "hello": 2, "world": 1, "a": 1, "b": 1, "x\ty": 1}
    toks = words.line_tokens(df).where(F.col("offset") == 1).orderBy("pos").collect()
    assert [(r["pos"], r["word"]) for r in toks] == [(0, ""), (1, "a"), (2, ""), (3, "b")]


def test_lower_uses_full_unicode_mapping(spark):
    df = records(spark, ["İstanbul STRASSE"])
    got = sorted(r["word"] for r in words.word_counts(df).collect())
    assert got == ["i̇stanbul", "strasse"]


def test_favourite_colour_keeps_zero_rows_and_ignores_invalid_votes(spark):
    votes = ["ann,Blue", "bob,green", "ann,red", "cy,RED", "bob,yellow", "nocomma", "dee, red",
             "Ann,red,extra", "eve,", None]
    df = records(spark, votes)
    counts = {r["color"]: r["count"] for r in colors.color_counts(colors.clean_votes(df)).collect()}
    assert counts == {"red": 3, "green": 1, "blue": 0}
    rejects = {r["offset"] for r in colors.vote_rejects(df).collect()}
    assert rejects == {5, 8, 9}
    changes = colors.color_count_changes(colors.clean_votes(df)).orderBy("offset", "step").collect()
    assert [(r["offset"], r["step"], r["color"], r["count"]) for r in changes] == [
        (0, 2, "blue", 1), (1, 2, "green", 1), (2, 1, "blue", 0), (2, 2, "red", 1),
        (3, 2, "red", 2), (7, 2, "red", 3)]


def _tx(cid, name, amount, when):
    return json.dumps({"customerId": cid, "customerName": name, "transactionTimestamp": when, "amount": amount})


def test_balance_keeps_last_arrival_name_and_greatest_time(spark):
    values = [
        _tx("c1", "Ann", 10, "2020-07-01 12:00:05 UTC"),
        _tx("c2", "Bob", 0, "2020-07-01 12:00:06 UTC"),
        _tx("c1", "Annie", 99.9, "2020-07-01 12:00:01 UTC"),
        _tx("c3", "Cy", "5", "1969-12-31 00:00:00 UTC"),
        _tx("c4", "Di", 1, "2020-11-01 01:30:00 EDT"),
        _tx("c5", "Ed", 1, "2020-11-01 01:30:00 EST"),
        _tx("c6", "Fy", 1, "2020-11-01 01:30:00 IST"),
        _tx("c7", "Gu", 1, "2020-11-01T01:30:00"),
        '{"customerId":',
        None,
        json.dumps({"customerName": "No id", "amount": 1, "transactionTimestamp": "2020-07-01 12:00:00 UTC"}),
    ]
    df = records(spark, values)
    state = {r["customerId"]: r for r in bank.balances(bank.accepted_transactions(df)).collect()}
    assert state["c1"]["customerName"] == "Annie" and state["c1"]["count"] == 2 and state["c1"]["balance"] == 109
    assert state["c1"]["transactionTimestamp"] == datetime(2020, 7, 1, 12, 0, 5)
    assert state["c3"]["balance"] == 5 and state["c3"]["transactionTimestamp"] == datetime(1970, 1, 1)
    assert state["c4"]["transactionTimestamp"] == datetime(2020, 11, 1, 5, 30)
    assert state["c5"]["transactionTimestamp"] == datetime(2020, 11, 1, 6, 30)
    assert set(state) == {"c1", "c2", "c3", "c4", "c5"}
    rejects = bank.transaction_rejects(df).collect()
    assert {r["offset"] for r in rejects} == {6, 7, 8, 9, 10}
    assert all(r["reason"] for r in rejects)
    assert bank.transaction_rejects(df).count() + bank.accepted_transactions(df).count() == len(values)
    record = {r["key"]: json.loads(r["value"]) for r in bank.balance_records(
        bank.balances(bank.accepted_transactions(df))).collect()}
    assert record["c3"] == {"customerName": "Cy", "count": 1, "balance": 5,
                            "transactionTimestamp": "1970-01-01 00:00:00 UTC"}


def test_profile_descriptions_and_bands(spark):
    rows = [("Ann", "Lee", "GB", 4.0), ("Bo", "straße", "US", 2.4), ("Cy", "x", "IN", 2.5),
            ("Di", "y", "IN", 4.2), ("Ed", "z", "GB", 4.3), ("Fy", "w", "GB", float("nan")),
            ("Gu", "v", "GB", 1e7), ("Hy", None, "GB", 3.0), ("Iv", "u", "GB", None)]
    df = spark.createDataFrame([(*r, 0, i, _ts(i)) for i, r in enumerate(rows)],
                               "firstname string, lastname string, countrycode string, rating double, "
                               "partition int, offset long, timestamp timestamp")
    got = {r["offset"]: r["description"] for r in profiles.describe_profiles(df).collect()}
    assert got[0] == "Ann LEE from GB has a rating of 4.0 stars. Good"
    assert got[1] == "Bo STRASSE from US has a rating of 2.4 stars. Poor"
    assert got[2].endswith("2.5 stars. Good") and got[3].endswith("4.2 stars. Good")
    assert got[4].endswith("4.3 stars. Excellent") and got[5].endswith("NaN stars. Excellent")
    assert got[6].endswith("1.0E7 stars. Excellent")
    assert got[7] is None and got[8] is None
    bands = {r["offset"]: r["band"] for r in df.select("offset", profiles.rating_band(F.col("rating")).alias("band")).collect()}
    assert bands[8] == "Excellent"


def test_country_table_asof_and_seen_once(spark):
    changes = spark.createDataFrame(
        [("GB", "Britain", 0, 1, _ts(1)), ("GB", "UK", 0, 2, _ts(5)), ("GB", None, 0, 3, _ts(8)),
         ("FR", "France", 0, 4, _ts(2)), ("XK", None, 0, 5, _ts(3)), ("gb", "lower", 0, 6, _ts(3))],
        "countrycode string, countryname string, partition int, offset long, timestamp timestamp")
    profs = spark.createDataFrame(
        [("a", "b", code, 1.0, 0, i, _ts(t)) for i, (code, t) in
         enumerate([("GB", 0), ("GB", 3), ("GB", 5), ("GB", 9), ("FR", 9), ("ZZ", 9), (None, 9), ("US", 9)])],
        "firstname string, lastname string, countrycode string, rating double, partition int, offset long, "
        "timestamp timestamp")
    table = {r["countrycode"]: r["countryname"] for r in profiles.country_table_of(changes).collect()}
    assert table == {"FR": "France", "gb": "lower"}
    asof = {r["offset"]: (r["countrycode"], r["countryname"]) for r in profiles.with_country_asof(profs, changes).collect()}
    assert asof == {0: (None, None), 1: ("GB", "Britain"), 2: ("GB", "UK"), 3: (None, None),
                    4: ("FR", "France"), 5: (None, None), 6: (None, None), 7: (None, None)}
    current = {r["offset"]: r["countrycode"] for r in profiles.with_current_country(profs, changes).collect()}
    assert current[0] is None and current[4] == "FR"
    once = {r["countrycode"] for r in profiles.codes_seen_once(profs).collect()}
    assert once == {"FR", "ZZ", "US"}
    firsts = {r["countrycode"]: r["first_offset"] for r in profiles.first_sightings(profs).collect()}
    assert firsts == {"GB": 0, "FR": 4, "ZZ": 5, "US": 7}
    changes_once = profiles.once_changes(profs).where(F.col("countrycode") == "GB").orderBy("offset").collect()
    assert [(r["offset"], r["in_result"]) for r in changes_once] == [(0, True), (1, False)]


def test_driver_fields_match_ignoring_case(spark):
    values = ['{"DRIVERID": 7, "countryCode": "US", "city": "NYC", "driverName": "d7"}',
              '{"driverid": "8", "COUNTRYCODE": "GB", "city": null, "driverName": "d8", "lat": 1.5}',
              '{"driverId": 9, "DriverId": 10, "city": 5}',
              '{"driverId": "x9"}', "[1,2]", '{"driverId":', None]
    df = records(spark, values, keys=["7", "8", "9", "9", "k", "k", "7"])
    typed = {r["offset"]: r for r in drivers.typed_locations(df).collect()}
    assert set(typed) == {0, 1, 2, 3}
    assert typed[0]["driverId"] == 7 and typed[0]["countryCode"] == "US"
    assert typed[1]["driverId"] == 8 and typed[1]["countryCode"] == "GB" and typed[1]["city"] is None
    assert typed[2]["driverId"] is None and typed[2]["city"] is None
    assert typed[3]["driverId"] is None
    assert {r["offset"] for r in drivers.location_rejects(df).collect()} == {4, 5}
    latest = {r["key"]: r["driverId"] for r in drivers.latest_locations(df).collect()}
    assert latest == {"8": 8, "9": None}


def test_customer_records_defaults_and_rejections(spark):
    base = {"first_name": "A", "last_name": "B", "age": 41, "height": 170.5, "weight": 70.25}
    address = {"address": "1 Main", "city": "N", "street": "Main", "postcode": 12345, "type": "PO BOX"}
    v2 = {**base, "customer_address": address, "signup_ts": 1593604800123}
    values = [
        json.dumps(base),
        json.dumps({**base, "automated_email": False}),
        json.dumps({**base, "automated_email": None}),
        json.dumps({**base, "age": "41"}),
        json.dumps(v2),
        json.dumps({**v2, "customer_address": {**address, "postcode": "01234"}, "customer_emails": ["a@x", "a@x"]}),
        json.dumps({**v2, "customer_address": {**address, "type": "HOME"}}),
        json.dumps({**v2, "customer_emails": [1]}),
        '{"first_name":',
    ]
    df = records(spark, values).withColumn("schema_version", F.lit(1))
    v1 = {r["offset"]: r for r in customers.accepted(customers.conform_customers(df, nested=False), False).collect()}
    assert v1[0]["automated_email"] is True and v1[1]["automated_email"] is False
    assert set(v1) == {0, 1, 4, 5, 6, 7}
    nested = customers.conform_customers(df, nested=True)
    ok = {r["offset"]: r for r in customers.accepted(nested, True).collect()}
    assert set(ok) == {4, 5}
    assert ok[4]["customer_emails"] == [] and ok[4]["customer_address"]["postcode"]["member0"] == 12345
    assert ok[5]["customer_address"]["postcode"]["member1"] == "01234"
    assert ok[5]["customer_emails"] == ["a@x", "a@x"]
    assert ok[4]["signup_ts"] == datetime(2020, 7, 1, 12, 0, 0, 123000)
    assert customers.rejected(nested).count() + len(ok) == len(values)
    filled = customers.conform_customers(
        df, nested=True, address_backfill=F.struct(
            F.lit("x").alias("address"), F.lit("y").alias("city"),
            F.struct(F.lit(None).cast("int").alias("member0"), F.lit("0").alias("member1")).alias("postcode"),
            F.lit("z").alias("street"), F.lit("RESIDENTIAL").alias("type")),
        signup_backfill=F.lit("2020-01-01 00:00:00"))
    assert {r["offset"] for r in customers.accepted(filled, True).collect()} == {0, 1, 4, 5}


def test_bulk_target_rules_and_outcomes(spark):
    rows = [("posts", "1", '{"a":1}'), ("posts", "1", '{"a":2}'), ("Posts", "1", "{}"), ("posts ", "2", "{}"),
            (None, "3", "{}"), ("_x", "4", "{}"), ("posts", "", "{}"), ("posts", "5", "[1,2,3]"),
            ("posts", "6", "42"), ("strike", "14", '{"k":'), ("a" * 256, "7", "{}"), ("ok", "8", '{"b": 1}')]
    df = spark.createDataFrame([(*r, 0, i, _ts(i)) for i, r in enumerate(rows)],
                               "target string, doc_id string, body string, partition int, offset long, "
                               "timestamp timestamp")
    docs = {(r["target"], r["doc_id"]): r["body"] for r in bulk.routed_documents(df).collect()}
    assert docs == {("posts", "1"): '{"a":2}', ("ok", "8"): '{"b": 1}'}
    out = {r["offset"]: (r["status"], r["version"]) for r in bulk.request_outcomes(df).collect()}
    assert out[0] == ("created", 1) and out[1] == ("updated", 2)
    assert all(out[i][0] == "failed" for i in range(2, 11))


def test_results_do_not_depend_on_the_session_time_zone(spark):
    values = [_tx("c1", "Ann", 10, "2020-11-01 01:30:00 EDT"), _tx("c1", "Ann", 5, "2020-03-08 02:30:00 CET")]
    df = records(spark, values)
    previous = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            state = bank.balances(bank.accepted_transactions(df))
            row = bank.balance_records(state).first()
            micros = state.select(F.unix_micros("transactionTimestamp")).first()[0]
            seen.append((row["value"], micros))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert len(set(seen)) == 1
    assert json.loads(seen[0][0])["transactionTimestamp"] == "2020-11-01 05:30:00 UTC"
