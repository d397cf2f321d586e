"""Laws of the notice jobs that have no fixed expected rows: ids, ordinals, nesting, packages,
staging and year re-runs, on the landed tables and on small rows built here."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tenderlake.operators.nesting import unflatten
from tenderlake.operators.ordinal import sheet_ordinal
from tenderlake.plans import notices as N
from tenderlake.sources.tables import read_table


def test_release_ids_unique_prefixed_and_stable(spark, sf001):
    first = N.notice_release_ids(spark, sf001)
    rows = first.collect()
    raw = {(r.sheet_file, r.sheet_row): r.id_publicatie
           for r in read_table(spark, sf001, "notices").select("sheet_file", "sheet_row", "id_publicatie").collect()}
    assert len({r.release_id for r in rows}) == len(rows)
    assert all(r.release_id.startswith(raw[(r.sheet_file, r.sheet_row)] + "-") for r in rows)
    # The same ids with a different partitioning of the input.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = {(r.sheet_file, r.sheet_row): r.release_id for r in N.notice_release_ids(spark, sf001).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert again == {(r.sheet_file, r.sheet_row): r.release_id for r in rows}


def test_repeated_lines_get_distinct_release_ids(spark):
    # Made-up sheet lines: the second repeats the first on the next sheet row.
    rows = [("n1", "01-02-2020", "f1", 2), ("n1", "01-02-2020", "f1", 3), ("n2", None, "f1", 4)]
    df = spark.createDataFrame(rows, "id_publicatie string, publicatiedatum string, sheet_file string, sheet_row long")
    ordered = N.with_year_and_ordinal(df)
    ids = ordered.select(N.release_ids(ordered, "id_publicatie", ["id_publicatie", "publicatiedatum"]).alias("r")).collect()
    assert len({r.r for r in ids}) == 3


def test_ordinal_is_dense_per_year_and_ignores_buckets(spark):
    rows = [(f"f{i % 3}", i, 2020 + (i % 2) if i % 5 else None) for i in range(2, 200)]
    df = spark.createDataFrame(rows, "sheet_file string, sheet_row long, year int").repartition(7)
    small = {(r.sheet_file, r.sheet_row): r.ordinal
             for r in sheet_ordinal(df, "year", bucket_rows=4).collect()}
    big = {(r.sheet_file, r.sheet_row): r.ordinal for r in sheet_ordinal(df, "year").collect()}
    assert small == big
    by_year: dict = {}
    for f, r, y in rows:
        by_year.setdefault(y, []).append((f, r))
    for y, lines in by_year.items():
        expected = {key: i for i, key in enumerate(sorted(lines))}
        assert {k: small[k] for k in lines} == expected


def test_flat_table_dates_and_recodes_on_edge_rows(spark):
    # Made-up notice lines covering the dirty values the sheet holds.
    cols = ["id_publicatie", "publicatiedatum", "type_opdracht", "jaarlijks_of_maandelijkse_waarde",
            "waarde_uitbesteding", "kvknummer", "officiele_benaming", "nationaal_identificatienummer",
            "perceel_id", "sheet_file", "sheet_row"]
    rows = [
        ("a", "05-03-2021", "Werken", "6 Maanden", "25%", "77", "Acme", "77", "L1", "f", 2),
        ("b", "5-3-2021", "werken", "2 Jaren", "5000", None, "Acme", "1", None, "f", 3),
        ("c", "31-02-2021", "Marktconsultatie", "1 Jaar", "Onbekend", None, None, "1", None, "f", 4),
        ("d", None, None, "1,5 Jaren", "12,5%", "9", None, None, None, "f", 5),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'sheet_row' else 'string'}" for c in cols))
    flat = {r.sheet_row: r for r in N.clean_notices(df).collect()}
    assert flat[2]["date"] == "2021-03-05T00:00:00Z" and flat[3]["date"] == "2021-03-05T00:00:00Z"
    assert flat[4]["date"] is None and flat[5]["date"] is None
    assert [flat[i]["tender/mainProcurementCategory"] for i in (2, 3, 4)] == ["works", None, None]
    assert [flat[i]["tender/contractPeriod/durationInDays"] for i in (2, 3, 4, 5)] == [180, 730, None, None]
    assert flat[2]["awards/subcontracting/minimumPercentage"] == 0.25
    assert flat[2]["awards/subcontracting/value/amount"] is None
    assert flat[3]["awards/subcontracting/value/amount"] == "5000"
    assert flat[4]["awards/subcontracting/value/amount"] is None
    assert flat[5]["awards/subcontracting/minimumPercentage"] is None
    assert flat[2]["awards/id"] == "77-0-L1"
    assert flat[3]["awards/id"] == "Acme-1"  # second line of 2021
    assert flat[4]["awards/id"] is None
    assert flat[2]["parties/1/roles"] == "buyer;supplier"
    assert flat[3]["parties/1/roles"] == "supplier"
    assert flat[5]["parties/1/roles"] is None
    assert flat[3]["tag"] == "tender;award" and flat[4]["tag"] == "tender"


def _walk(value):
    if isinstance(value, dict):
        yield value
        for v in value.values():
            yield from _walk(v)
    elif isinstance(value, list):
        yield value
        for v in value:
            yield from _walk(v)


def test_nested_releases_omit_empty_values(spark, sf001):
    rows = N.notice_nested_releases(spark, sf001).select(F.to_json("release").alias("j")).collect()
    assert rows
    for r in rows:
        doc = json.loads(r.j)
        for node in _walk(doc):
            assert node != {} and node != [] and None not in (node if isinstance(node, list) else [])


def test_dual_role_party_is_merged(spark):
    paths = ["id", "parties/0/id", "parties/0/name", "parties/0/roles", "parties/1/id", "parties/1/name",
             "parties/1/roles"]
    # Made-up buyer that is also the awarded supplier.
    df = spark.createDataFrame([("r1", "77", "Buyer", "buyer", "77", None, "buyer;supplier")],
                               ", ".join(f"`{p}` string" for p in paths))
    doc = json.loads(unflatten(df, paths, {"parties"}, {"parties/roles"}).select(F.to_json("release")).first()[0])
    assert doc["parties"] == [{"id": "77", "name": "Buyer", "roles": ["buyer", "supplier"]}]


def test_unindexed_array_path_is_one_element_array(spark):
    paths = ["id", "tender/lots/id", "awards/relatedLots", "bids/statistics/2/value"]
    df = spark.createDataFrame([("r1", "L1", "L1", "3")], ", ".join(f"`{p}` string" for p in paths))
    doc = json.loads(unflatten(df, paths, {"tender/lots", "awards", "bids/statistics"}, {"awards/relatedLots"})
                     .select(F.to_json("release")).first()[0])
    assert doc["tender"]["lots"] == [{"id": "L1"}]
    assert doc["awards"] == [{"relatedLots": ["L1"]}]
    assert doc["bids"]["statistics"] == [{"value": "3"}]


def test_packages_hold_every_release_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    summary = N.notice_package_chunks(spark, sf001, max_releases=100, published_on="2024-01-02", out_dir=out)
    rows = summary.collect()
    written = [json.loads(r.value) for r in spark.read.text(out).collect()]
    total = read_table(spark, sf001, "notices").count()
    assert sum(r.release_count for r in rows) == total
    assert sum(len(d["releases"]) for d in written) == total
    assert all(len(d["releases"]) <= 100 for d in written)
    assert all(d["publishedDate"] == "2024-01-02T00:00:00Z" for d in written)
    by_year: dict = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r)
    for chunks in by_year.values():
        chunks.sort(key=lambda r: r.chunk)
        assert all(c.release_count == 100 for c in chunks[:-1])


def test_year_rerun_replaces_only_that_year(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    first = N.notice_year_rerun(spark, sf001, year=2019, out_dir=out, published_on="2024-01-02")
    N.notice_year_rerun(spark, sf001, year=2020, out_dir=out, published_on="2024-01-02")
    before = sorted(r.value for r in spark.read.text(os.path.join(out, "year=2020")).collect())
    again = N.notice_year_rerun(spark, sf001, year=2019, out_dir=out, published_on="2024-01-02")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert sorted(r.value for r in spark.read.text(os.path.join(out, "year=2020")).collect()) == before
    ordinals = sorted(r.ordinal for r in again.collect())
    assert ordinals == list(range(len(ordinals)))
    with pytest.raises(ValueError):
        N.notice_year_rerun(spark, sf001, year=1900, out_dir=out)


def test_flat_staging_reads_back_unchanged(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        copy = tempfile.mkdtemp(prefix="run-")
        N.notice_flat_table(spark, tables).write.mode("overwrite").parquet(copy)
        flat = spark.read.parquet(copy)
        back = N.notice_flat_staging(spark, tables, out_dir=tempfile.mkdtemp(prefix="run-"))
        digest = F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in flat.columns])))
        want = sorted(r[0] for r in flat.select(digest).collect())
        got = sorted(r[0] for r in back.select(digest).collect())
        assert want == got


def test_header_mapping_ignores_case_and_keeps_unmapped(spark):
    # Made-up headers: one in upper case, one unmapped.
    df = spark.createDataFrame([("x", "Ja", "v", "f", 2)], "ID_PUBLICATIE string, gpa string, Extra string, "
                                                            "sheet_file string, sheet_row long")
    renamed = N.rename_by_mapping(df)
    assert renamed.columns == ["sheet_file", "sheet_row", "id", "tender/coveredBy", "EXTRA"]


def test_ordinal_numbers_lines_without_file_or_row(spark):
    rows = [("f", 2, 2020), (None, 3, 2020), ("f", None, 2020), ("g", 1, 2020)]
    df = spark.createDataFrame(rows, "sheet_file string, sheet_row long, year int")
    got = sorted(r.ordinal for r in sheet_ordinal(df, "year").collect())
    assert got == [0, 1, 2, 3]


def test_nested_releases_round_trip_plain_paths(spark, sf001):
    """Every flat value outside arrays reappears at its path in the nested release, typed."""
    flat = N.typed_for_nesting(N.clean_notices(N.read_notices(spark, sf001)))
    paths = [p for p in N.path_columns(flat)
             if not any("/".join(p.split("/")[:i + 1]) in N.RELEASE_ARRAYS for i in range(len(p.split("/"))))
             and p not in N.RELEASE_LISTS]
    nested = N.unflatten(flat, N.path_columns(flat), N.RELEASE_ARRAYS, N.RELEASE_LISTS, keep=N.ORDER_COLUMNS)
    releases = {(r.sheet_file, r.sheet_row): json.loads(r.j) for r in
                nested.select(*N.ORDER_COLUMNS, F.to_json("release").alias("j")).collect()}
    values = flat.select(*N.ORDER_COLUMNS, *[F.to_json(F.struct(F.col(f"`{p}`").alias("v"))).alias(p) for p in paths])
    checked = 0
    for row in values.collect():
        doc = releases[(row.sheet_file, row.sheet_row)]
        for p in paths:
            expected = json.loads(row[p]).get("v")
            node = doc
            for part in p.split("/"):
                node = node.get(part) if isinstance(node, dict) else None
            assert node == expected, (p, node, expected)
            checked += 1
    assert checked > 10_000


def test_nested_arrays_keep_filled_slots_in_order(spark, sf001):
    """Bid statistics keep their filled slots in slot order; parties merge when ids are equal."""
    flat = N.clean_notices(N.read_notices(spark, sf001))
    nested = N.nest_releases(flat)
    docs = {(r.sheet_file, r.sheet_row): json.loads(r.j) for r in
            nested.select(*N.ORDER_COLUMNS, F.to_json("release").alias("j")).collect()}
    cols = [f"bids/statistics/{i}/measure" for i in range(4)] + ["parties/0/id", "parties/1/id", "parties/1/name"]
    for r in flat.select(*N.ORDER_COLUMNS, *[F.col(f"`{c}`") for c in cols]).collect():
        doc = docs[(r.sheet_file, r.sheet_row)]
        measures = [r[f"bids/statistics/{i}/measure"] for i in range(4) if r[f"bids/statistics/{i}/measure"]]
        got = [s["measure"] for s in doc.get("bids", {}).get("statistics", [])]
        assert got == measures
        buyer, supplier = r["parties/0/id"], r["parties/1/id"]
        parties = doc.get("parties", [])
        if supplier is not None and supplier == buyer:
            assert len(parties) == 1 and parties[0]["roles"] == ["buyer", "supplier"]
        elif supplier is not None or r["parties/1/name"] is not None:
            assert len(parties) == 2


def test_numbering_shuffles_the_lines_once(spark):
    rows = [("a.xlsx", i, 2020 + i % 2, f"text {i}") for i in range(9)]
    df = spark.createDataFrame(rows, "sheet_file string, sheet_row long, year int, text string")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        plan = sheet_ordinal(df, "year")._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    # One for the lines; the others carry the counts of the buckets.
    assert plan.count("Exchange hashpartitioning") <= 4
