"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tenderlake.functions import notices as N
from tenderlake.functions.parsing import (
    code_map,
    day_month_year,
    first_filled,
    iso_date_prefix,
    plain_decimal,
    space_split,
    whole_long,
    yes_no,
    yes_to_code,
)
from tenderlake.plans.purchases import observation_key, submission_method


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_plain_numbers(spark):
    df = one_column(spark, ["1250000.50", "1.250.000", "-3", "+4.5", "12,5", " 7", "", None, "5."])
    got = [r[0] for r in df.select(plain_decimal("v")).collect()]
    assert got == [Decimal("1250000.500"), None, Decimal("-3.000"), Decimal("4.500"), None, None, None, None, None]
    assert [r[0] for r in one_column(spark, ["6", "06", "-1", "1.0", None]).select(whole_long("v")).collect()] == [
        6, 6, None, None, None]


def test_day_month_year(spark):
    df = one_column(spark, ["05-03-2021", "5-3-2021", "31-02-2021", "2021-03-05", " 5-3-2021", "5-3-21", "29-2-2024", None])
    got = [r[0] for r in df.select(day_month_year("v")).collect()]
    assert got == [dt.date(2021, 3, 5), dt.date(2021, 3, 5), None, None, None, None, dt.date(2024, 2, 29), None]


def test_iso_date_prefix(spark):
    df = one_column(spark, ["2024-05-31", "2024-05-31T10:00", "2024-02-30", "31-05-2024", "", None])
    got = [r[0] for r in df.select(iso_date_prefix("v")).collect()]
    assert got == [dt.date(2024, 5, 31), dt.date(2024, 5, 31), None, None, None, None]


def test_first_filled(spark):
    df = spark.createDataFrame([("", None, "X"), (None, "", None), ("a", "b", "c")], "a string, b string, c string")
    assert [r[0] for r in df.select(first_filled("a", "b", "c")).collect()] == ["X", "", "a"]


def test_space_split(spark):
    df = one_column(spark, ["CA AT", "  CA   ca  ", "", "   ", None, "XX"])
    assert [r[0] for r in df.select(space_split("v")).collect()] == [["CA", "AT"], ["CA", "ca"], [], [], [], ["XX"]]


def test_codes_and_answers(spark):
    df = one_column(spark, ["Ja", "Nee", "ja", " Ja", "Nee ", None])
    rows = df.select(yes_no("v"), yes_to_code("v", "GPA")).collect()
    assert [r[0] for r in rows] == [True, False, None, None, None, None]
    assert [r[1] for r in rows] == ["GPA", None, None, None, None, None]
    methods = one_column(spark, ["Openbaar", "Marktconsultatie", "openbaar", None])
    assert [r[0] for r in methods.select(code_map("v", N.PROCUREMENT_METHOD_CODES)).collect()] == [
        "open", None, None, None]


def test_durations_and_shares(spark):
    df = one_column(spark, ["6 Maanden", "2 Jaren", "1 Jaar", "1 Maand", "36 maanden", "1,5 Jaren", None])
    assert [r[0] for r in df.select(N.duration_in_days("v")).collect()] == [180, 730, None, None, None, None, None]
    shares = one_column(spark, ["25%", "12,5%", "5000", "Onbekend", "100%", None])
    rows = shares.select(N.subcontract_share("v"), N.subcontract_amount("v")).collect()
    assert [r[0] for r in rows] == [0.25, None, None, None, 1.0, None]
    assert [r[1] for r in rows] == [None, None, Decimal("5000.000"), None, None, None]


def test_award_ids_and_tags(spark):
    df = spark.createDataFrame([("77", None, 4, "L1"), (None, "Acme", 0, None), (None, None, 1, "L2")],
                               "kvk string, name string, ordinal long, lot string")
    rows = df.select(N.award_id(N.supplier_key("kvk", "name"), "ordinal", "lot"),
                     N.release_tag("kvk", "name")).collect()
    assert [r[0] for r in rows] == ["77-4-L1", "Acme-0", None]
    assert [r[1] for r in rows] == [["tender", "award"], ["tender", "award"], ["tender"]]


def test_purchase_expressions(spark):
    df = spark.createDataFrame([("o1", "2020-01-01", "open"), ("o2", None, "Open"), (None, "2020", "direct"),
                                ("o3", "x", None)], "o string, d string, m string")
    rows = df.select(observation_key("o", "d"), submission_method("m")).collect()
    assert [r[0] for r in rows] == ["o12020-01-01", None, None, "o3x"]
    assert [r[1] for r in rows] == ["electronicSubmission", "", "written", ""]
