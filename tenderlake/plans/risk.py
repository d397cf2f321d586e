"""Disaster-risk jobs: geography tree, indicator catalogue tree and monthly indicator values.

Geography comes as map features in two layers: departments (loaded as ``DISTRICT`` under a
created ``STATE`` root) and districts (``SUB DISTRICT`` under their department). Indicator values
arrive wide, one column per indicator slug, and are stored long, partitioned by period.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tenderlake.operators.geometry import rings, simplify_column, snap_to_grid
from tenderlake.session import job_dir
from tenderlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Indicators always loaded in addition to the visible ones.
WHITELIST = ["topsis-score"]
# Period shown when a view names none.
DEFAULT_PERIOD = "2026_03"
# Geography types treated as sub-districts in the drill-down.
SUBDISTRICT_TYPES = ["SUB DISTRICT"]
# Tolerance of the simplified shape and grid of the snapped shape, in degrees.
SIMPLIFY_TOLERANCE = 0.003
SNAP_GRID_SIZE = 0.0001
# The stored long values; declared, since a table without rows has no file to tell them.
LONG_VALUES = "geo_code string, period string, slug string, value double"
# The created root of the geography tree.
ROOT_CODE = "PY"
ROOT_NAME = "Paraguay"
ROOT_TYPE = "STATE"
DEPARTMENT_TYPE = "DISTRICT"
DISTRICT_TYPE = "SUB DISTRICT"

# The indicator catalogue as published: CSV header -> column name.
CATALOGUE_HEADERS = [
    ("indicatorSlug", "indicator_slug"),
    ("indicatorTitle", "indicator_title"),
    ("indicatorDescription", "indicator_description"),
    ("indicatorCategory", "indicator_category"),
    ("parent", "parent"),
    ("unit", "unit"),
    ("datasource", "datasource"),
    ("visible_on_platform", "visible_on_platform"),
]


def kept_indicators(catalogue: DataFrame, whitelist: list[str] = WHITELIST) -> DataFrame:
    """Indicators flagged visible (exactly ``y``) or whitelisted."""
    return catalogue.where((F.col("visible_on_platform") == "y") | F.col("indicator_slug").isin(list(whitelist)))


def slug_column(slug: str) -> str:
    """The wide values table names each indicator column after its slug, ``-`` made ``_``."""
    return slug.replace("-", "_")


def values_long(values: DataFrame, slugs: list[str], keys: list[str] = ("geo_code", "period")) -> DataFrame:
    """Unpivot the wide values to (keys..., slug, value), dropping null values."""
    present = [s for s in slugs if slug_column(s) in values.columns]
    if not present:
        return values.select(*keys, F.lit(None).cast("string").alias("slug"),
                             F.lit(None).cast("double").alias("value")).where(F.lit(False))
    pairs = F.array(*[F.struct(F.lit(s).alias("slug"), F.col(slug_column(s)).cast("double").alias("value"))
                      for s in present])
    return values.select(*keys, F.inline(pairs)).where(F.col("value").isNotNull())


def kept_slugs(catalogue: DataFrame, whitelist: list[str] = WHITELIST) -> list[str]:
    """Slugs of the kept indicators. The catalogue is a fixed, small reference sheet, so its slugs
    are read once to plan the unpivot."""
    return sorted(r[0] for r in kept_indicators(catalogue, whitelist).select("indicator_slug").collect())


def geography_tree(geo_units: DataFrame, root_code: str = ROOT_CODE, root_name: str = ROOT_NAME) -> DataFrame:
    """The three-level geography: the created root, departments under it and districts under
    their department (parent null when the department is unknown)."""
    departments = geo_units.where(F.col("layer") == "departments")
    districts = geo_units.where(F.col("layer") == "districts")
    dept_codes = departments.select(F.col("dpto").alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    root = geo_units.sparkSession.createDataFrame(
        [(None, root_code, root_name, ROOT_TYPE, None, None, 0)],
        "feature_id bigint, code string, name string, geo_type string, parent_code string, parent_type string, depth int")
    dept_rows = departments.select(
        "feature_id", F.col("dpto").alias("code"), F.col("dpto_desc").alias("name"),
        F.lit(DEPARTMENT_TYPE).alias("geo_type"), F.lit(root_code).alias("parent_code"),
        F.lit(ROOT_TYPE).alias("parent_type"), F.lit(1).alias("depth"))
    linked = districts.join(dept_codes, districts["dpto"] == dept_codes["_parent"], "left")
    dist_rows = linked.select(
        "feature_id", F.col("unique_id").alias("code"), F.col("dist_desc").alias("name"),
        F.lit(DISTRICT_TYPE).alias("geo_type"), F.col("_parent").alias("parent_code"),
        F.when(F.col("_parent").isNotNull(), F.lit(DEPARTMENT_TYPE)).alias("parent_type"),
        F.lit(2).alias("depth"))
    return root.unionByName(dept_rows).unionByName(dist_rows)


def shapes(geo_units: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE, grid: float = SNAP_GRID_SIZE) -> DataFrame:
    """Per ring: the original points, the simplified copy, and the simplified copy snapped."""
    r = rings(geo_units)
    simplified = r.withColumn("simplified", simplify_column(F.col("points"), tolerance))
    return simplified.withColumn("snapped", snap_to_grid(F.col("simplified"), grid))


def indicator_hierarchy(catalogue: DataFrame, whitelist: list[str] = WHITELIST) -> DataFrame:
    """Kept indicators with the slug of their parent (matched exactly by title among kept
    indicators), their depth and their path of slugs from the top. Indicators on or below a cycle
    have neither depth nor path."""
    kept = kept_indicators(catalogue, whitelist).select(
        F.col("indicator_slug").alias("slug"), F.col("indicator_title").alias("title"), "parent")
    by_title = kept.groupBy(F.col("title").alias("_ptitle")).agg(F.min("slug").alias("parent_slug"))
    nodes = kept.join(by_title, kept["parent"] == by_title["_ptitle"], "left").drop("_ptitle")
    # Every step doubles how far up each path reaches, so their number is the logarithm of the
    # number of indicators. Who still has someone above after that is on or below a cycle.
    walk = nodes.select("slug", "title", "parent_slug", F.lit(0).alias("depth"), F.col("slug").alias("path"), F.col("parent_slug").alias("up"))
    for _ in range(kept.count().bit_length()):
        above = walk.select(F.col("slug").alias("up"), F.col("depth").alias("up_depth"), F.col("path").alias("up_path"), F.col("up").alias("next"))
        walk = walk.join(above, "up", "left").select(
            "slug", "title", "parent_slug", (F.col("depth") + F.coalesce(F.col("up_depth") + 1, F.lit(0))).alias("depth"),
            F.concat_ws("/", "up_path", "path").alias("path"), F.col("next").alias("up"))
    ended = F.col("up").isNull()
    return walk.select("slug", "title", "parent_slug", F.when(ended, F.col("depth")).cast("int").alias("depth"), F.when(ended, F.col("path")).alias("path"))


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the quoted, headed indicator catalogue CSV under a declared all-text schema; fields
    may hold commas, doubled quotes and line breaks; spaces are kept."""
    schema = StructType([StructField(h, StringType()) for h, _ in CATALOGUE_HEADERS])
    df = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
          .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false").option("enforceSchema", "false")
          .option("nullValue", "\u0001").option("emptyValue", "")
          .schema(schema).csv(path))
    return df.select(*[F.col(h).alias(name) for h, name in CATALOGUE_HEADERS])


def read_values_csv(spark: SparkSession, path: str, slugs: list[str]) -> DataFrame:
    """Read a state's wide indicator values from headed CSV: ``geo_code``, ``period`` (text),
    then one numeric column per indicator, named as its slug with ``-`` made ``_``. Cells are
    read as text and bound by header name, so column order does not matter; an indicator
    without a column is null."""
    raw = spark.read.option("header", "true").option("mode", "FAILFAST").csv(path)
    present = set(raw.columns)

    def value(slug: str):
        name = slug_column(slug)
        col = F.col(f"`{name}`").try_cast(DoubleType()) if name in present else F.lit(None).cast(DoubleType())
        return col.alias(name)

    return raw.select("geo_code", "period", *[value(s) for s in slugs])


# ---------------------------------------------------------------------------------------------
# Jobs of (spark, tables_dir)
# ---------------------------------------------------------------------------------------------

def risk_geography_load(spark: SparkSession, tables_dir: str, root_code: str = ROOT_CODE,
                        root_name: str = ROOT_NAME, out_dir: str | None = None) -> DataFrame:
    """Build and write the geography tree; districts without a department are written to an
    ``orphans`` table beside it and logged. Returns the written tree."""
    geo = read_table(spark, tables_dir, "geo_units")
    target = out_dir or job_dir(spark, "risk_geography")
    tree = geography_tree(geo, root_code, root_name)
    tree.write.mode("overwrite").parquet(f"{target}/geography")
    written = spark.read.parquet(f"{target}/geography")
    orphans = written.where((F.col("geo_type") == DISTRICT_TYPE) & F.col("parent_code").isNull())
    orphans.write.mode("overwrite").parquet(f"{target}/orphans")
    log.warning("%d districts have no department", spark.read.parquet(f"{target}/orphans").count())
    return written


def geography_drilldown(spark: SparkSession, tables_dir: str, region: str | None = None,
                        period: str = DEFAULT_PERIOD, whitelist: list[str] = WHITELIST) -> DataFrame:
    """Districts of one department with their kept indicator values for one period.

    ``region`` defaults to the smallest department code."""
    geo = read_table(spark, tables_dir, "geo_units")
    values = read_table(spark, tables_dir, "indicator_values")
    catalogue = read_table(spark, tables_dir, "indicators")
    if region is None:
        region = geo.where(F.col("layer") == "departments").select(F.min("dpto")).first()[0]
    districts = geo.where((F.col("layer") == "districts") & (F.col("dpto") == F.lit(region))).select(
        F.col("unique_id").alias("geo_code"), F.col("dist_desc").alias("name"))
    of_period = values.where(F.col("period") == F.lit(period))
    long = values_long(of_period, kept_slugs(catalogue, whitelist))
    return long.join(districts, "geo_code").select("geo_code", "name", "slug", "value")


def indicator_tree(spark: SparkSession, tables_dir: str, whitelist: list[str] = WHITELIST) -> DataFrame:
    """The tree of visible and whitelisted indicators with depth and path."""
    return indicator_hierarchy(read_table(spark, tables_dir, "indicators"), whitelist)


def indicator_values_long(spark: SparkSession, tables_dir: str, whitelist: list[str] = WHITELIST,
                          out_dir: str | None = None) -> DataFrame:
    """Load the wide monthly values into one long table of kept indicators, written partitioned
    by period; returns the written table."""
    values = read_table(spark, tables_dir, "indicator_values")
    catalogue = read_table(spark, tables_dir, "indicators")
    long = values_long(values, kept_slugs(catalogue, whitelist))
    target = out_dir or job_dir(spark, "indicator_values")
    (long.hint("rebalance", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(target))
    # Read back, the column of the folders comes last.
    return spark.read.schema(LONG_VALUES).parquet(target).select("geo_code", "period", "slug", "value")


def indicator_period_slice(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                           whitelist: list[str] = WHITELIST) -> DataFrame:
    """One period's values of the kept indicators (the period filter reaches the scan)."""
    values = read_table(spark, tables_dir, "indicator_values")
    catalogue = read_table(spark, tables_dir, "indicators")
    of_period = values.where(F.col("period") == F.lit(period))
    return values_long(of_period, kept_slugs(catalogue, whitelist)).select("geo_code", "slug", "value")


def geometry_simplify(spark: SparkSession, tables_dir: str, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    """A simplified copy of every ring, beside its point count."""
    r = rings(read_table(spark, tables_dir, "geo_units"))
    return r.select("feature_id", F.col("polygon").cast("int"), F.col("ring").cast("int"),
                    F.size("points").cast("int").alias("n_points"),
                    simplify_column(F.col("points"), tolerance).alias("simplified"))


def geometry_snap_grid(spark: SparkSession, tables_dir: str, size: float = SNAP_GRID_SIZE) -> DataFrame:
    """Every ring snapped to the grid, consecutive repeated points dropped."""
    r = rings(read_table(spark, tables_dir, "geo_units"))
    return r.select("feature_id", F.col("polygon").cast("int"), F.col("ring").cast("int"),
                    snap_to_grid(F.col("points"), size).alias("snapped"))


def risk_tables_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     whitelist: list[str] = WHITELIST) -> DataFrame:
    """The whole risk import: geography tree, simplified and snapped shapes stored beside the
    originals, indicator tree and long values by period. Returns one row per written table
    with its row count."""
    target = out_dir or job_dir(spark, "risk_tables")
    geo = read_table(spark, tables_dir, "geo_units")
    catalogue = read_table(spark, tables_dir, "indicators")
    values = read_table(spark, tables_dir, "indicator_values")
    geography_tree(geo).write.mode("overwrite").parquet(f"{target}/geography")
    shapes(geo).write.mode("overwrite").parquet(f"{target}/shapes")
    indicator_hierarchy(catalogue, whitelist).write.mode("overwrite").parquet(f"{target}/indicators")
    (values_long(values, kept_slugs(catalogue, whitelist)).hint("rebalance", "period").write.mode("overwrite")
     .partitionBy("period").parquet(f"{target}/values"))
    parts = [spark.read.parquet(f"{target}/{t}") for t in ["geography", "shapes", "indicators"]]
    parts = [df.select(F.lit(t).alias("table_name")) for t, df in
             zip(["geography", "shapes", "indicators", "values"], [*parts, spark.read.schema(LONG_VALUES).parquet(f"{target}/values")], strict=True)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
