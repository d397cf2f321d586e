"""GeoJSON layers: one geography row per feature, typed by layer and named from properties."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A feature with its geometry's coordinates kept as JSON text, since their depth depends on the
# geometry type.
FEATURE_SCHEMA = ("struct<type:string, properties:map<string,string>, "
                  "geometry:struct<type:string, coordinates:string>>")
POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def read_features(spark: SparkSession, path: str, line_delimited: bool = False) -> DataFrame:
    """Features of GeoJSON files: FeatureCollection files, each read whole by one task, or, for
    large layers, files with one Feature per line, be it a collection's or one on its own."""
    if line_delimited:
        feature = F.regexp_replace("value", r"^\s*,|,\s*$", "")
        return spark.read.text(path).select(F.from_json(feature, FEATURE_SCHEMA).alias("f")).where("f.type = 'Feature'").select("f.*")
    files = spark.read.option("wholetext", "true").text(path)
    collection = F.from_json("value", f"struct<type:string, features:array<{FEATURE_SCHEMA}>>")
    return files.select(F.explode(collection["features"]).alias("f")).select("f.*")


PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def code_from_template(properties: Column, template: str) -> Column:
    """A code built from a template such as ``{DPTO}-{unique_ID}``: literal text kept, each
    ``{property}`` replaced by that feature property; null when a used property is missing."""
    parts: list[Column] = []
    pos = 0
    for m in PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(properties[m.group(1)])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit(template)


def layer_rows(features: DataFrame, geo_type: str, code_template: str, name_property: str,
               parent_template: str | None = None) -> DataFrame:
    """Geography rows (code, name, parent_code, geo_type, coordinates as a list of polygons)."""
    props = F.col("properties")
    coords = F.col("geometry.coordinates")
    multipolygon = (F.when(F.col("geometry.type") == "Polygon", F.array(F.from_json(coords, POLYGON)))
                    .otherwise(F.from_json(coords, MULTIPOLYGON)))
    parent = code_from_template(props, parent_template) if parent_template else F.lit(None).cast("string")
    return features.select(code_from_template(props, code_template).alias("code"),
                           props[name_property].alias("name"), parent.alias("parent_code"),
                           F.lit(geo_type).alias("geo_type"), multipolygon.alias("coordinates"))


def read_layer(spark: SparkSession, path: str, geo_type: str, code_template: str, name_property: str,
               parent_template: str | None = None, line_delimited: bool = False) -> DataFrame:
    """Read one layer; codes and parent codes come from ``{property}`` templates."""
    return layer_rows(read_features(spark, path, line_delimited), geo_type, code_template, name_property,
                      parent_template)
