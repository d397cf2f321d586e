"""Groups of rows that share a bucket, cut into cells of bounded size.

Two rows with a common bucket meet in at least one cell. A bucket larger than ``lane`` is dealt
into lanes and every pair of lanes gets a cell, so no task holds more than about two lanes,
however hot the bucket is, and no pair of rows is ever written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANE = 1024


def dealt(entries: DataFrame, bucket: str, member: str, lane: int = LANE) -> DataFrame:
    """One row per member and cell: ``bucket``, ``member``, the member's ``lane`` and the cell's
    lanes ``left`` <= ``right``. Buckets of a single row are left out."""
    lanes = (entries.groupBy(bucket).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
             .select(bucket, F.ceil(F.col("rows") / lane).cast("int").alias("lanes")))
    return (entries.join(lanes, bucket)
            .withColumn("lane", F.pmod(F.xxhash64(member), "lanes").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
            .withColumn("left", F.least("lane", "other")).withColumn("right", F.greatest("lane", "other"))
            .drop("lanes", "other"))


def distinct_cells(entries: DataFrame, lane: int = LANE) -> DataFrame:
    """The different sets of members that meet in some bucket, one row per ``cell`` and
    ``member``. ``entries`` has the columns ``bucket`` and ``member`` (both long)."""
    return (dealt(entries, "bucket", "member", lane).groupBy("bucket", "left", "right")
            .agg(F.sort_array(F.collect_set("member")).alias("members")).where("size(members) > 1")
            .groupBy("members").agg(F.count(F.lit(1)))
            .select(F.xxhash64("members").alias("cell"), F.explode("members").alias("member")))
