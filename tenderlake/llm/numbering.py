"""Gapless numbers within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id holds the partition above this many bits.
ROW_BITS = 33


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: the position, from 0, of each row within its ``group``.

    ``rows`` is a stored table with a column ``row`` from ``monotonically_increasing_id``. Rows
    are numbered within the part of the group that one partition wrote; only the sizes of these
    parts get a running sum over the whole group."""
    parted = rows.withColumn("part", F.shiftright("row", ROW_BITS))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy(group, "part").agg(F.count(F.lit(1)).alias("rows"))
              .select(group, "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy("row")) - 1
    return parted.withColumn(name, within).join(starts, [group, "part"]).withColumn(name, F.col("first") + F.col(name)).drop("part", "first")
