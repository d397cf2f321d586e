"""Purchasing jobs on small rows built here, against brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tenderlake.plans import purchases as P
from tenderlake.sources.reports import report_schema
from tenderlake.sources.tables import read_table


def table(spark, name, rows):
    """A purchasing table of ``name``'s declared schema from partial rows (dicts)."""
    schema = report_schema(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def lookups(spark, rows):
    return spark.createDataFrame(
        [(r.get("list_name"), r.get("code"), r.get("title"), r.get("description"), r.get("scheme"), r.get("parent"))
         for r in rows], "list_name string, code string, title string, description string, scheme string, parent string")


def test_first_quote_keeps_earliest_per_trimmed_tenderer(spark):
    quotes = table(spark, "quotes", [
        {"quote_number": "q1", "requisition_number": "r", "tenderer_id": "A", "entry_date": dt.date(2020, 1, 2)},
        {"quote_number": "q2", "requisition_number": "r", "tenderer_id": "A ", "entry_date": dt.date(2020, 1, 1)},
        {"quote_number": "q3", "requisition_number": "r", "tenderer_id": "B", "entry_date": dt.date(2020, 1, 5)},
        {"quote_number": "q5", "requisition_number": "r", "tenderer_id": "B", "entry_date": None},
        {"quote_number": "q4", "requisition_number": "r", "tenderer_id": "C", "entry_date": dt.date(2020, 1, 1)},
        {"quote_number": "q0", "requisition_number": "r", "tenderer_id": "C", "entry_date": dt.date(2020, 1, 1)},
    ])
    kept = {r.quote_number: r.tenderer_id for r in P.first_quotes(quotes).collect()}
    assert kept == {"q2": "A ", "q5": "B", "q0": "C"}


def _fanout_tables(spark):
    projects = table(spark, "projects", [{"req_nbr": "r1", "alternate_id_1": "30000001"},
                                         {"req_nbr": "r2", "alternate_id_1": None},
                                         {"req_nbr": None, "alternate_id_1": "30000001"}])
    contracts = table(spark, "contracts", [{"purchasing_document": "30000001", "item": str(i)} for i in range(2)])
    payments = table(spark, "payments", [{"observation_id": f"o{i}", "contract_number": "30000001",
                                          "date_paid": "2020-01-0" + str(i + 1)} for i in range(3)])
    po_lines = table(spark, "po_lines", [{"purchasing_document": f"45{i}", "item": "10", "outline_agreement": "30000001",
                                          "gross_order_value": Decimal("10.00")} for i in range(4)])
    task_orders = table(spark, "task_orders", [])
    quotes = table(spark, "quotes", [
        {"quote_number": "q1", "requisition_number": "r1", "tenderer_id": "T1"},
        {"quote_number": "q2", "requisition_number": "r1", "tenderer_id": " T1"},
        {"quote_number": "q3", "requisition_number": "r1", "tenderer_id": "T2"}])
    return projects, contracts, payments, po_lines, task_orders, quotes


def test_release_arrays_match_brute_force(spark):
    projects, contracts, payments, po_lines, task_orders, quotes = _fanout_tables(spark)
    got = {r.req_nbr: r.asDict() for r in P.release_arrays(projects, po_lines, payments, task_orders, quotes).collect()}
    assert got["r1"]["contract_numbers"] == ["30000001"]
    assert got["r1"]["po_documents"] == ["450", "451", "452", "453"]
    assert got["r1"]["observation_keys"] == ["o02020-01-01", "o12020-01-02", "o22020-01-03"]
    assert got["r1"]["task_orders"] == []
    assert got["r1"]["tenderers"] == ["T1", "T2"]
    assert got["r2"]["contract_numbers"] == [] and got["r2"]["tenderers"] == []
    assert set(got) == {"r1", "r2"}


def test_shared_contract_inflates_project_totals(spark, tmp_path):
    projects = table(spark, "projects", [{"req_nbr": "a", "alternate_id_1": "20000001"},
                                         {"req_nbr": "b", "alternate_id_1": "20000001"},
                                         {"req_nbr": "c", "alternate_id_1": "20000009"}])
    po_lines = table(spark, "po_lines", [
        {"purchasing_document": "20000001", "item": "1", "gross_order_value": Decimal("10.00")},
        {"purchasing_document": "20000001", "item": "2", "gross_order_value": Decimal("20.00")}])
    path = str(tmp_path)
    projects.write.parquet(f"{path}/projects.parquet")
    po_lines.write.parquet(f"{path}/po_lines.parquet")
    rows = {(r.alternate_id_1, r.purchasing_document): r.full_orders_amount
            for r in P.project_order_totals(spark, path).collect()}
    assert rows == {("20000001", "20000001"): Decimal("60.00"), ("20000009", None): None}
    totals = {r.purchasing_document: r.full_orders_amount for r in P.po_document_totals(spark, path).collect()}
    assert totals == {"20000001": Decimal("30.00")}


def test_unit_key_matches_only_recoded_codes(spark):
    units = lookups(spark, [{"list_name": "unit", "code": c, "title": c.lower()} for c in ["M4", "NAR", "EA", "USD"]])
    lines = spark.createDataFrame([("USD",), ("EA",), ("M4",), ("usd",), ("",), (None,)], "order_unit string")
    sheet = P.sheet(units, "unit", "u_").withColumn("_key", P.unit_key(F.col("u_code")))
    got = sorted((r.order_unit, r.u_code) for r in lines.join(sheet, lines["order_unit"] == sheet["_key"], "left")
                 .select("order_unit", "u_code").collect() if r.order_unit is not None)
    assert got == [("", None), ("EA", "NAR"), ("M4", None), ("USD", "M4"), ("usd", None)]


def test_direct_lines_and_project_lines_split_the_table(spark, sf001):
    po_lines, projects = read_table(spark, sf001, "po_lines"), read_table(spark, sf001, "projects")
    direct = P.direct_lines(po_lines, projects)
    owned = po_lines.join(projects.select(F.col("alternate_id_1").alias("_cn")),
                          po_lines["purchasing_document"] == F.col("_cn"), "left_semi")
    assert direct.count() + owned.count() == po_lines.count()
    assert direct.unionByName(owned).exceptAll(po_lines).isEmpty()


def test_status_as_of(spark):
    today = dt.date(2024, 6, 1)
    rows = spark.createDataFrame([("2024-05-31", None, "active"), ("2024-06-01", None, "active"),
                                  (None, None, "active"), ("2024-05-31T10:00", None, "x"), ("bad", "2020-01-01", "y")],
                                 "po string, start string, stored string")
    got = [r[0] for r in rows.select(P.status_as_of(F.col("po"), F.col("start"), F.col("stored"),
                                                    F.lit(today))).collect()]
    assert got == ["complete", "active", "active", "complete", "complete"]


def test_exclude_keys_drops_blocked_and_null_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert sorted(r.k for r in P.exclude_keys(df, "k", ["b"]).collect()) == ["a"]
    assert sorted(r.k for r in P.exclude_keys(df, "k", None).collect()) == ["a", "b"]
    keys = spark.createDataFrame([("a",), (None,)], "x string")
    assert sorted(r.k for r in P.exclude_keys(df, "k", keys).collect()) == ["b"]
