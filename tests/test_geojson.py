"""GeoJSON layers: templated codes and both geometry types, on a small collection built here."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tenderlake.sources.geojson import code_from_template, read_layer


def test_code_from_template(spark):
    df = spark.createDataFrame([({"A": "1", "B": "x"},)], "p map<string,string>")
    row = df.select(code_from_template(F.col("p"), "{A}").alias("a"), code_from_template(F.col("p"), "PY-{A}-{B}").alias("b"),
                    code_from_template(F.col("p"), "{C}").alias("c")).first()
    assert (row.a, row.b, row.c) == ("1", "PY-1-x", None)


def test_reads_polygons_and_multipolygons(spark, tmp_path):
    ring = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    collection = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"unique_ID": "11", "DIST_DESC_": "Uno ", "DPTO": "1"},
         "geometry": {"type": "Polygon", "coordinates": [ring]}},
        {"type": "Feature", "properties": {"unique_ID": "12", "DIST_DESC_": "Dos", "DPTO": "1"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[ring], [ring]]}}]}
    (tmp_path / "districts.geojson").write_text(json.dumps(collection))
    rows = {r.code: r for r in read_layer(spark, str(tmp_path), "SUB DISTRICT", "{unique_ID}", "DIST_DESC_",
                                          "{DPTO}").collect()}
    assert rows["11"].name == "Uno " and rows["11"].parent_code == "1"
    assert [[list(p) for p in r] for r in rows["11"].coordinates[0]] == [ring]
    assert len(rows["12"].coordinates) == 2
