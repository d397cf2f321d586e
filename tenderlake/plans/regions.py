"""Analysis of districts: where they lie, their indicators by region and month, their composite risk
and where high risks meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.operators.locating import points_in_areas
from tenderlake.plans.risk import DEPARTMENT_TYPE, ROOT_CODE, ROOT_TYPE, WHITELIST, kept_slugs, slug_column, values_long
from tenderlake.sources.tables import read_table

# Factors that raise the composite risk, and the one that lowers it.
RAISING = ["hazard_index", "exposure_index", "fragility_index"]
LOWERING = "coping_capacity"
LAST_PERIOD = "2026_03"


def located_districts(geo_units: DataFrame) -> DataFrame:
    """Every district with the departments that its points lie in, and how many do."""
    departments = geo_units.where("layer = 'departments'")
    districts = geo_units.where("layer = 'districts'").select(
        "feature_id", "unique_id", "dpto", F.flatten(F.flatten("coordinates")).alias("points"))
    points = districts.select("feature_id", F.explode("points").alias("p")).select("feature_id", F.col("p")[0].alias("x"), F.col("p")[1].alias("y"))
    areas = departments.select(F.struct(F.col("feature_id").alias("department_id"), F.col("dpto").alias("located_dpto")).alias("area"), "coordinates")
    found = points_in_areas(points, areas).groupBy("feature_id", "area").agg(F.count(F.lit(1)).alias("points_inside"))
    return (districts.withColumn("n_points", F.size("points").cast("long")).drop("points").join(found, "feature_id", "left")
            .select("feature_id", "unique_id", "dpto", "area.department_id", "area.located_dpto", "n_points",
                    F.coalesce("points_inside", F.lit(0)).alias("points_inside")))


def region_members(geo_units: DataFrame, root_code: str = ROOT_CODE) -> DataFrame:
    """The districts (``geo_code``) of every department and of the root, each once. Districts filed
    under no known department belong nowhere."""
    known = geo_units.where("layer = 'departments'").select("dpto")
    filed = geo_units.where("layer = 'districts'").join(known, "dpto", "left_semi")
    regions = F.array(F.struct(F.lit(DEPARTMENT_TYPE).alias("geo_type"), F.col("dpto").alias("region_code")),
                      F.struct(F.lit(ROOT_TYPE).alias("geo_type"), F.lit(root_code).alias("region_code")))
    return filed.select(F.col("unique_id").alias("geo_code"), F.inline(regions)).distinct()


def rolled_up(values: DataFrame, geo_units: DataFrame, slugs: list[str], root_code: str = ROOT_CODE) -> DataFrame:
    """Count, sum and mean of the district values of every region, period and slug. A district's
    repeated rows are averaged first."""
    columns = [slug_column(s) for s in slugs if slug_column(s) in values.columns]
    averaged = values.groupBy("geo_code", "period").agg(F.count(F.lit(1)).alias("rows"), *(F.avg(c).alias(c) for c in columns))
    long = values_long(averaged, slugs).join(region_members(geo_units, root_code), "geo_code")
    return long.groupBy("geo_type", "region_code", "period", "slug").agg(
        F.count(F.lit(1)).alias("district_count"), F.sum("value").alias("value_sum"), F.avg("value").alias("value_mean"))


def topsis(factors: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Score every row of ``factors`` within its ``period`` by its distance to the points of lowest
    and highest risk, from 0 to 1. Weights are 1 unless given."""
    names = [*RAISING, LOWERING]
    stats = factors.groupBy("period").agg(*(f(F.col(n)).alias(f"{s}_{n}") for n in names for s, f in
                                            (("norm", lambda c: F.sqrt(F.sum(c * c))), ("low", F.min), ("high", F.max))))

    def distance(to_high: bool):
        total = F.lit(0.0)
        for name in names:
            end = F.col(f"{'high' if to_high == (name != LOWERING) else 'low'}_{name}")
            scale = F.when(F.col(f"norm_{name}") > 0, F.lit(float((weights or {}).get(name, 1))) / F.col(f"norm_{name}")).otherwise(0.0)
            total = total + F.pow((F.col(name) - end) * scale, F.lit(2))
        return F.sqrt(total)

    near = factors.join(stats, "period").withColumn("to_low", distance(False)).withColumn("to_high", distance(True))
    return near.select("geo_code", "period", F.expr("try_divide(to_low, to_low + to_high)").alias("score"))


def months_until(last_period: str, months: int) -> list[str]:
    """The ``months`` calendar months ending with ``last_period``, as yyyy_MM."""
    year, month = (int(part) for part in last_period.split("_"))
    numbers = range(12 * year + month - months, 12 * year + month)
    return [f"{n // 12:04d}_{n % 12 + 1:02d}" for n in numbers]


def monthly_series(values: DataFrame, geo_units: DataFrame, slugs: list[str], periods: list[str]) -> DataFrame:
    """One row per department or district, slug and period. A month without a value takes that of
    the latest earlier period that has one, named in ``source_period``."""
    code = F.when(F.col("layer") == "departments", F.col("dpto")).when(F.col("layer") == "districts", F.col("unique_id"))
    regions = geo_units.select(code.alias("geo_code")).where("geo_code is not null").distinct()
    series = (regions.withColumn("slug", F.explode(F.lit(slugs).cast("array<string>")))
              .withColumn("period", F.explode(F.lit(periods).cast("array<string>"))))
    columns = [slug_column(s) for s in slugs if slug_column(s) in values.columns]
    averaged = (values.where(F.col("period").isin(periods)).groupBy("geo_code", "period")
                .agg(F.count(F.lit(1)).alias("rows"), *(F.avg(c).alias(c) for c in columns)))
    known = values_long(averaged, slugs).withColumn("own", F.struct("value", F.col("period").alias("source_period"))).drop("value")
    so_far = Window.partitionBy("geo_code", "slug").orderBy("period")
    return (series.join(known, ["geo_code", "slug", "period"], "left")
            .withColumn("latest", F.last("own", ignorenulls=True).over(so_far)).select("geo_code", "slug", "period", "latest.*"))


def neighbours(places: DataFrame, distance: float) -> DataFrame:
    """(``feature_id``, ``near``) of all places (``feature_id``, ``x``, ``y``) at most ``distance``
    apart, each with itself. Places meet in the cells of a grid, never all with all."""
    # A little wider than the distance, so that rounding can't part neighbours by two cells.
    cell = 1.001 * distance
    placed = places.select("feature_id", "x", "y", F.floor(F.col("x") / cell).alias("column"), F.floor(F.col("y") / cell).alias("row"))
    around = (placed.withColumn("column", F.explode(F.sequence(F.col("column") - 1, F.col("column") + 1)))
              .withColumn("row", F.explode(F.sequence(F.col("row") - 1, F.col("row") + 1))))
    others = placed.toDF("near", "near_x", "near_y", "column", "row")
    close = F.hypot(F.col("x") - F.col("near_x"), F.col("y") - F.col("near_y")) <= distance
    found = around.join(others, ["column", "row"]).where(close & (F.col("feature_id") != F.col("near")))
    return found.select("feature_id", "near").union(places.select("feature_id", "feature_id"))


def hotspots(geo_units: DataFrame, values: DataFrame, distance: float) -> DataFrame:
    """The Getis-Ord statistic of every district and period with a risk: by how many standard
    deviations the risks of its neighbourhood, itself included, sum up to more than expected."""
    points = F.flatten(F.flatten("coordinates"))
    xs, ys = F.transform(points, lambda p: p[0]), F.transform(points, lambda p: p[1])
    districts = geo_units.where("layer = 'districts'").select(
        "feature_id", "unique_id", ((F.array_min(xs) + F.array_max(xs)) / 2).alias("x"), ((F.array_min(ys) + F.array_max(ys)) / 2).alias("y"))
    risks = (values.groupBy(F.col("geo_code").alias("unique_id"), "period").agg(F.avg("overall_risk").alias("risk"))
             .where("risk is not null"))
    rows = districts.join(risks, "unique_id").select("feature_id", "unique_id", "period", "risk")
    sums = (neighbours(districts, distance).join(rows.select(F.col("feature_id").alias("near"), "period", "risk"), "near")
            .groupBy("feature_id", "period").agg(F.count(F.lit(1)).alias("neighbour_count"), F.sum("risk").alias("near_risk")))
    stats = rows.groupBy("period").agg(F.count(F.lit(1)).alias("n"), F.avg("risk").alias("mean"), F.stddev_pop("risk").alias("spread"),
                                       (F.min("risk") < F.max("risk")).alias("varied"))
    k, n = F.col("neighbour_count"), F.col("n")
    score = (F.col("near_risk") - k * F.col("mean")) / (F.col("spread") * F.sqrt(k * (n - k) / (n - 1)))
    return (rows.join(sums, ["feature_id", "period"]).join(stats, "period")
            .select("feature_id", "unique_id", "period", "risk", "neighbour_count", F.when(F.col("varied") & (k < n), score).alias("z_score")))


# ---------------------------------------------------------------------------------------------
# Jobs of (spark, tables_dir)
# ---------------------------------------------------------------------------------------------

def district_location_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department each district actually lies in, to repair those filed under none or the wrong one."""
    return located_districts(read_table(spark, tables_dir, "geo_units"))


def indicator_values_by_region(spark: SparkSession, tables_dir: str, whitelist: list[str] = WHITELIST,
                               root_code: str = ROOT_CODE) -> DataFrame:
    """Monthly values of the kept indicators, rolled up from districts to departments and the root."""
    slugs = kept_slugs(read_table(spark, tables_dir, "indicators"), whitelist)
    return rolled_up(read_table(spark, tables_dir, "indicator_values"), read_table(spark, tables_dir, "geo_units"), slugs, root_code)


def risk_topsis_scores(spark: SparkSession, tables_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Each district's monthly composite risk from hazard, exposure, fragility and coping capacity."""
    districts = read_table(spark, tables_dir, "geo_units").where("layer = 'districts'").select(F.col("unique_id").alias("geo_code"))
    values = read_table(spark, tables_dir, "indicator_values").dropna(subset=[*RAISING, LOWERING])
    return topsis(values.join(districts, "geo_code", "left_semi"), weights)


def indicator_monthly_series(spark: SparkSession, tables_dir: str, last_period: str = LAST_PERIOD, months: int = 12,
                             whitelist: list[str] = WHITELIST) -> DataFrame:
    """The complete monthly series of the kept indicators for charts and maps, with the month that
    each value comes from."""
    slugs = kept_slugs(read_table(spark, tables_dir, "indicators"), whitelist)
    return monthly_series(read_table(spark, tables_dir, "indicator_values"), read_table(spark, tables_dir, "geo_units"), slugs,
                          months_until(last_period, months))


def risk_hotspots(spark: SparkSession, tables_dir: str, distance: float = 0.3) -> DataFrame:
    """Where neighbouring districts together have unusually high or low risk each month. The
    ``distance`` is in degrees and above 0."""
    return hotspots(read_table(spark, tables_dir, "geo_units"), read_table(spark, tables_dir, "indicator_values"), distance)
