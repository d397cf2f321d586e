"""Districts by place and region, risk scores, notices across releases and contract totals, on small
made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics
from decimal import Decimal

import pytest

from tenderlake.operators.components import components
from tenderlake.plans import purchases, records, regions
from tenderlake.sources.reports import report_schema

GEO = "feature_id long, layer string, dpto string, unique_id string, coordinates array<array<array<array<double>>>>"


def square(x, y, size):
    return [[float(a), float(b)] for a, b in ((x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y))]


def star(rng, x, y, size, points):
    """A closed ring around (x, y) with many slanted edges."""
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(points))
    ring = [[x + math.cos(t) * size * rng.uniform(0.3, 1), y + math.sin(t) * size * rng.uniform(0.3, 1)] for t in turns]
    return [*ring, ring[0]]


def in_ring(x, y, ring):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:], strict=True):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def test_districts_are_located_like_by_testing_every_polygon(spark):
    rng = random.Random(9)
    departments = [(1, "departments", "01", None, [[square(-57, -25, 1.5), square(-56.5, -24.5, 0.4)], [square(-50, -20, 0.01)]]),
                   (2, "departments", "02", None, [[star(rng, -55.4, -24.3, 1.1, 40), star(rng, -55.4, -24.3, 0.2, 9)]]),
                   (3, "departments", None, None, [[star(rng, 0, 0, 0.35, 12)], [star(rng, 0.1, 0, 0.3, 12)]])]
    districts = [(100 + i, "districts", rng.choice(["01", "02", "09", None]), f"d{i}",
                  [[star(rng, rng.choice([-56, -55.5, 0]) + rng.uniform(-1, 1), rng.choice([-24.4, 0]) + rng.uniform(-1, 1), 0.4, 15)]
                   for _ in range(rng.randint(1, 2))]) for i in range(60)]
    want = set()
    for i, _, dpto, unique, shape in districts:
        points = [p for polygon in shape for ring in polygon for p in ring]
        found = {}
        for d, _, code, _, polygons in departments:
            n = sum(any(in_ring(x, y, p[0]) and not any(in_ring(x, y, hole) for hole in p[1:]) for p in polygons) for x, y in points)
            if n:
                found[d, code] = n
        want |= {(i, unique, dpto, *d, len(points), n) for d, n in (found or {(None, None): 0}).items()}
    got = regions.located_districts(spark.createDataFrame(departments + districts, GEO))
    assert {tuple(r) for r in got.collect()} == want
    assert regions.located_districts(spark.createDataFrame([], GEO)).count() == 0


def test_values_roll_up_along_the_tree(spark):
    units = [(1, "departments", "A", None), (2, "departments", "B", None), (3, "districts", "A", "a1"), (4, "districts", "A", "a2"),
             (5, "districts", "B", "b1"), (6, "districts", "X", "x1"), (7, "districts", None, "n1"), (8, "districts", "A", "a1")]
    geo = spark.createDataFrame([(*u, []) for u in units], GEO)
    values = spark.createDataFrame([("a1", "2025_04", 2.0, 5.0), ("a1", "2025_04", 4.0, None), ("a2", "2025_04", 5.0, None),
                                    ("b1", "2025_04", 10.0, None), ("x1", "2025_04", 99.0, 99.0), ("n1", "2025_04", 99.0, 1.0),
                                    ("A", "2025_04", 99.0, 1.0), ("b1", "2025_05", None, 1.0)], "geo_code string, period string, flood_area double, other double")
    got = {tuple(r) for r in regions.rolled_up(values, geo, ["flood-area", "missing"]).collect()}
    assert got == {("DISTRICT", "A", "2025_04", "flood-area", 2, 8.0, 4.0), ("DISTRICT", "B", "2025_04", "flood-area", 1, 10.0, 10.0),
                   ("STATE", "PY", "2025_04", "flood-area", 3, 18.0, 6.0)}


def test_risk_scores_by_hand(spark):
    schema = "geo_code string, period string, hazard_index double, exposure_index double, fragility_index double, coping_capacity double"
    rows = [("high", "p", 4.0, 0.0, 1.0, 0.0), ("low", "p", 0.0, 0.0, 1.0, 3.0), ("mid", "p", 3.0, 0.0, 1.0, 4.0), ("alone", "q", 1.0, 1.0, 1.0, 1.0)]
    got = {r.geo_code: r.score for r in regions.topsis(spark.createDataFrame(rows, schema)).collect()}
    # Hazard and coping capacity are divided by 5; exposure and fragility set nobody apart.
    assert got["alone"] is None and got["high"] == pytest.approx(math.hypot(0.8, 0.8) / math.hypot(0.8, 0.8))
    assert got["low"] == pytest.approx(0.2 / (0.2 + math.hypot(0.8, 0.6)))
    assert got["mid"] == pytest.approx(0.6 / (0.6 + math.hypot(0.2, 0.8)))


def notices(spark, rows):
    """Notice lines from partial rows; all columns that the functions read are there."""
    names = [*records.DATE_COLUMNS, *records.AMOUNT_COLUMNS, *records.ANSWER_COLUMNS, *records.LABELS, "waarde_uitbesteding",
             "jaarlijks_of_maandelijkse_waarde", "id_publicatie", "platform_kenmerk", "aanbesteding_id", "publicatie_ids", "naam_aanbesteding",
             "nationaal_identificatienummer", "naam_aanbestedende_dienst", "perceel_id", "opdracht", "kvknummer", "officiele_benaming"]
    schema = ", ".join(f"{n} string" for n in names) + ", sheet_file string, sheet_row long"
    return spark.createDataFrame([(*(r.get(n) for n in names), r.get("sheet_file", "f"), r.get("sheet_row", i + 2)) for i, r in enumerate(rows)], schema)


def test_notices_of_one_tender_are_found_through_any_chain(spark):
    rows = [("9", "k1", None, None), ("8", "k2", "k1", None), ("7", None, "k2", "55"), ("6", None, None, "x;55;"), ("5", None, None, "6"),
            ("4", "5", None, ""), ("3", None, None, None), ("3", None, None, "77"), ("10", None, None, "77")]
    got = records.tender_groups(notices(spark, [dict(zip(("id_publicatie", "platform_kenmerk", "aanbesteding_id", "publicatie_ids"), r, strict=True)) for r in rows]))
    # Process id 5 is no notice; 10 comes before 3 as text.
    assert {tuple(r) for r in got.collect()} == {*((i, "5", 5) for i in "56789"), ("4", "4", 1), ("3", "10", 2), ("10", "10", 2)}
    assert components(spark.createDataFrame([("b", "c"), ("a", "b"), ("x", "x")], "a string, b string")).count() == 2


def test_records_hold_the_last_known_values(spark):
    rows = [{"id_publicatie": "2", "platform_kenmerk": "k", "publicatiedatum": "2-1-2020", "naam_aanbesteding": "new", "perceel_id": "1", "opdracht": "lot"},
            {"id_publicatie": "1", "platform_kenmerk": "k", "publicatiedatum": "31-12-2019", "naam_aanbesteding": "old", "waarde_bedrag": "1",
             "oorspronkelijk_geraamde_waarde_bedrag": "12,5", "kvknummer": "s", "officiele_benaming": "Old name"},
            {"id_publicatie": "2", "platform_kenmerk": "k", "publicatiedatum": "30-2-2020", "naam_aanbesteding": "undated", "kvknummer": "s",
             "opdracht": "without a lot", "perceel_id": None},
            {"id_publicatie": "2", "aanbesteding_id": "k", "publicatiedatum": "02-01-2020", "perceel_id": "1", "officiele_benaming": "B"},
            {"id_publicatie": "3", "publicatiedatum": "1-1-2021"}, {"id_publicatie": "4", "aanbesteding_id": "q"}]
    got = {r.ocid: r.asDict(recursive=True) for r in records.compiled_records(notices(spark, rows)).collect()}
    assert got.pop("ocds-1l04xe-q") == {"ocid": "ocds-1l04xe-q", "notice_ids": ["4"], "last_date": None, "title": None, "buyer_id": None,
                                       "buyer_name": None, "tender_amount": None, "lots": [], "suppliers": []}
    assert got == {"ocds-1l04xe-k": {
        "ocid": "ocds-1l04xe-k", "notice_ids": ["1", "2"], "last_date": dt.date(2020, 1, 2), "title": "new", "buyer_id": None, "buyer_name": None,
        "tender_amount": "12,5", "lots": [{"id": "1", "title": "lot"}], "suppliers": [{"id": "B", "name": "B"}, {"id": "s", "name": "Old name"}]}}


def test_unreadable_values_are_counted(spark):
    good = {"publicatiedatum": "1-02-2020", "waarde_bedrag": "-12.50", "gpa": "Nee", "procedure": "Marktconsultatie", "waarde_uitbesteding": "25%",
            "jaarlijks_of_maandelijkse_waarde": "6 Maanden", "type_opdracht": "Werken"}
    bad = {"publicatiedatum": "31-2-2020", "waarde_bedrag": "1.250.000", "gpa": "ja", "procedure": "openbaar", "waarde_uitbesteding": "12,5%",
           "jaarlijks_of_maandelijkse_waarde": "1 Maand", "type_opdracht": " Werken"}
    more = [{"waarde_uitbesteding": "Onbekend"}, {"waarde_uitbesteding": "5000"}, {"waarde_uitbesteding": "10% of so"}, {"waarde_bedrag": "5\n"}, {"waarde_bedrag": ""}]
    got = {tuple(r) for r in records.unreadable_values(notices(spark, [good, bad, bad, *more])).collect()}
    assert got == {*((c, v, 2) for c, v in bad.items()), ("waarde_bedrag", "5\n", 1), ("waarde_bedrag", "", 1)}


def test_contract_totals_count_every_line_once(spark):
    def table(name, rows):
        schema = report_schema(name)
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    contracts = table("contracts", [{"purchasing_document": "3", "item": "1"}, {"purchasing_document": "3", "item": "1"}, {"purchasing_document": "2", "item": "9"}])
    lines = table("po_lines", [{"outline_agreement": "3", "purchasing_document": "3", "gross_order_value": Decimal(5), "total_invoiced": Decimal(1)},
                               {"outline_agreement": "3", "purchasing_document": "45", "gross_order_value": Decimal(7)},
                               {"purchasing_document": "3", "gross_order_value": Decimal(-2)}, {"purchasing_document": None, "gross_order_value": Decimal(99)}])
    payments = table("payments", [{"contract_number": "3", "vendor_type": "Subcontractor", "amount_paid": Decimal(4)},
                                  {"contract_number": "3", "vendor_type": "subcontractor", "amount_paid": Decimal(6)}, {"contract_number": "2", "vendor_type": "Prime"}])
    tasks = table("task_orders", [{"contract_number": "3", "amount": Decimal(8)}, {"contract_number": "3", "amount": None}])
    got = [tuple(r)[5:] for r in purchases.execution_summary(contracts, lines, payments, tasks).orderBy("contract_number").collect()]
    assert got == [(None,) * 5, *[(Decimal(10), Decimal(1), Decimal(10), Decimal(4), Decimal(8))] * 2]


def test_release_documents_merge_a_party_with_both_roles(spark):
    rows = [{"id_publicatie": "1", "publicatiedatum": "1-1-2020", "nationaal_identificatienummer": "b", "naam_aanbestedende_dienst": "Stad/é",
             "kvknummer": "b", "officiele_benaming": "Bedrijf", "mkb": "Ja", "naam_aanbesteding": ""},
            {"id_publicatie": "2", "publicatiedatum": "1-1-2020", "nationaal_identificatienummer": "b", "officiele_benaming": "S", "mkb": "ja"},
            {"id_publicatie": "3", "kvknummer": "k"}]
    got = {r.sheet_row: r for r in records.release_documents(notices(spark, rows)).collect()}
    assert [got[i].parties for i in (2, 3, 4)] == [
        '[{"details":{"scale":"sme"},"id":"b","name":"Bedrijf","roles":["buyer","supplier"]}]',
        '[{"id":"b","roles":["buyer"]},{"id":"S","name":"S","roles":["supplier"]}]', '[{"roles":["buyer"]},{"id":"k"}]']

    def values(node):
        inner = node.values() if isinstance(node, dict) else node if isinstance(node, list) else ()
        return [node, *(v for n in inner for v in values(n))]

    for row in got.values():
        release = json.loads(row.release)
        assert json.dumps(release["parties"], separators=(",", ":"), ensure_ascii=False) == row.parties
        assert list(release) == sorted(release) and not any(v in (None, "", {}, []) for v in values(release))


def test_split_purchases_reach_the_limit_within_days(spark):
    schema = report_schema("po_lines")
    day = dt.date(2024, 1, 1)
    lines = [("v", "1", 0, 60), ("v", "1", 5, 10), ("v", "2", 29, 30), ("v", "3", 30, 30), ("v", "4", 30, 100), ("v", "5", 30, -1),
             ("w", "6", 0, 99), ("v", "own", 30, 50), ("", "7", 0, 50), ("v", "8", None, 50)]
    rows = [{"vendor": v, "purchasing_document": d, "created_on": None if n is None else day + dt.timedelta(n), "gross_order_value": Decimal(a)} for v, d, n, a in lines]
    rows.append({**rows[0], "purchasing_document": "9", "outline_agreement": "o"})
    po_lines = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    projects = spark.createDataFrame([("own",), (None,)], "alternate_id_1 string")
    got = {tuple(r)[1:2] + tuple(r)[4:] for r in purchases.small_purchases_in_reach(po_lines, projects, 100, 30).collect()}
    assert got == {("1", 1, Decimal(70), False), ("2", 2, Decimal(100), True), ("3", 2, Decimal(60), False), ("6", 1, Decimal(99), False)}


def test_missing_months_take_the_latest_earlier_value(spark):
    assert regions.months_until("2026_02", 4) == ["2025_11", "2025_12", "2026_01", "2026_02"]
    geo = spark.createDataFrame([(1, "departments", "01", None, []), (2, "districts", "01", "d1", []), (3, "districts", None, None, [])], GEO)
    values = spark.createDataFrame([("d1", "2025_10", 9.0), ("d1", "2025_12", 2.0), ("d1", "2025_12", 4.0), ("d1", "2025_12", None),
                                    ("d1", "2026_01", None), ("d1", "2026_02", 5.0), ("other", "2025_11", 1.0)], "geo_code string, period string, a_b double")
    found = regions.monthly_series(values, geo, ["a-b", "absent"], regions.months_until("2026_02", 4)).collect()
    assert len(found) == 16 and {r.geo_code for r in found} == {"01", "d1"}
    series = sorted((r.period, r.value, r.source_period) for r in found if (r.geo_code, r.slug) == ("d1", "a-b"))
    assert series == [("2025_11", None, None), ("2025_12", 3.0, "2025_12"), ("2026_01", 3.0, "2025_12"), ("2026_02", 5.0, "2026_02")]
    assert all(r.value is None and r.source_period is None for r in found if (r.geo_code, r.slug) != ("d1", "a-b"))


def test_hotspots_equal_the_statistic_over_all_pairs(spark):
    rng = random.Random(4)
    corners = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(40)] + [(-0.3, 0.0), (0.0, 0.0), (9.0, 9.0)]
    geo = [(i, "districts", None, f"d{i}", [[square(x, y, 0.25)]]) for i, (x, y) in enumerate(corners)]
    risks = {(i, p): rng.uniform(0, 5) for i in range(len(corners)) for p in ("m1", "m2") if rng.random() < 0.8}
    rows = [(f"d{i}", p, r + d) for (i, p), r in risks.items() for d in (-0.5, 0.5)]
    rows += [("d0", "alone", 1.0), ("d1", "same", 2.0), ("d42", "same", 2.0), ("d2", "m1", None), ("unknown", "m1", 5.0)]
    risks |= {(0, "alone"): 1.0, (1, "same"): 2.0, (42, "same"): 2.0}
    found = regions.hotspots(spark.createDataFrame(geo, GEO), spark.createDataFrame(rows, "geo_code string, period string, overall_risk double"), 0.4)
    got = {(r.feature_id, r.period): r for r in found.collect()}
    assert got.keys() == risks.keys()
    for (i, period), row in got.items():
        month = {j: r for (j, p), r in risks.items() if p == period}
        near = [r for j, r in month.items() if math.dist(corners[i], corners[j]) <= 0.4]
        n, k, mean = len(month), len(near), sum(month.values()) / len(month)
        assert row.neighbour_count == k and row.risk == pytest.approx(month[i])
        if period in ("alone", "same"):
            assert row.z_score is None
        else:
            spread = math.sqrt(sum((r - mean) ** 2 for r in month.values()) / n)
            assert row.z_score == pytest.approx((sum(near) - k * mean) / (spread * math.sqrt(k * (n - k) / (n - 1))))


def test_versions_hold_every_change_of_a_field(spark):
    lines = [("A", None, "n1", "1-2-2024", 1, "10-3-2024"), ("A", None, "n1", "1-2-2024", 1, "10-3-2024"), ("A", "Z", "n2", "1-2-2024", 2, None),
             (None, "A", "n3", "15-2-2024", 3, "10-3-2024"), ("A", None, "n4", "2-3-2024", 4, "20-3-2024"), ("A", None, "n5", "3-3-2024", 5, "10-3-2024"),
             ("A", None, "n6", "no date", 6, "1-3-2024"), (None, None, "n7", "1-1-2024", 7, "1-1-2024")]
    notices = spark.createDataFrame([(*line, "s") for line in lines], "platform_kenmerk string, aanbesteding_id string, id_publicatie string, "
                                    "publicatiedatum string, sheet_row long, deadline string, sheet_file string")
    found = records.versioned_values(notices, ["deadline"]).orderBy("version").collect()
    assert [(r.version, r.value, r.id_publicatie) for r in found] == [
        (0, "1-3-2024", "n6"), (1, "10-3-2024", "n1"), (2, "20-3-2024", "n4"), (3, "10-3-2024", "n5")]
    assert {(r.ocid, r.field) for r in found} == {("ocds-1l04xe-A", "deadline")} and found[1].date == dt.date(2024, 2, 1)


def test_medians_equal_those_of_sorted_amounts(spark):
    rng = random.Random(8)
    amounts = {cell: [rng.choice([0.0, -5.0, 7.0, rng.uniform(-9, 1e6)]) for _ in range(size)] for cell, size in (("a", 1), ("b", 2), ("c", 301), ("d", 400))}
    found = records.medians(spark.createDataFrame([(c, a) for c, of in amounts.items() for a in of], "cell string, amount double"))
    assert {r.cell: r.median_amount for r in found.collect()} == pytest.approx({c: statistics.median(of) for c, of in amounts.items()})


def test_yearly_figures_count_each_thing_once_in_every_total(spark):
    names = ["id_publicatie", "platform_kenmerk", "aanbesteding_id", "publicatiedatum", "type_opdracht", "procedure", "soort_aanbestedende_dienst",
             "perceel_id", "kvknummer", "officiele_benaming", "waarde_bedrag", "waarde_valuta"]
    first = ("n1", "P", None, "1-2-2024", "Werken", "Openbaar", None, "1", "k1", "One", "100", "EUR")
    lines = [first, first, (*first[:4], "Diensten", *first[5:]), ("n2", None, "P", "1-2-2023", "werken", "Openbaar", "Gemeente", None, None, "Two", "50.5", "EUR"),
             ("n3", None, None, None, None, None, None, None, None, None, "7", "EUR"), ("n4", "Q", None, "3-3-2023", None, "Openbaar", None, "1", "k1", None, "9", "USD")]
    notices = spark.createDataFrame(lines, ", ".join(f"{n} string" for n in names))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in records.yearly_figures(notices).collect()}
    assert found["", None, None, None, None] == (4, 2, 2, 3, 75.25)
    assert found["year", 2023, None, None, None] == (2, 2, 2, 2, 50.5)
    assert found["year", None, None, None, None] == (1, 0, 0, 0, None)
    assert found["category", None, "works", None, None] == found["category", None, "services", None, None] == (1, 1, 1, 1, 100.0)
    assert found["year,procedure", 2024, None, "Openbaar", None] == (1, 1, 1, 1, 100.0)
    assert len({key[0] for key in found}) == 16
