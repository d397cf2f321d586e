"""Sheet-order ordinals that restart per group, computed without a global sort.

A window over a whole group would put every line of a year into one task. Instead the lines are
cut into buckets of at most ``bucket_rows`` consecutive sheet rows of one file. Only the bucket
counts (a table whose size is rows / bucket_rows plus one entry per file and group) get a running
sum; each line then adds its position inside its own bucket. Every task handles at most one
bucket, whatever the skew of years or files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NULL_GROUP = -(2 ** 31)


def sheet_ordinal(df: DataFrame, group: Column | str, file_col: str = "sheet_file",
                  row_col: str = "sheet_row", name: str = "ordinal",
                  bucket_rows: int = 1 << 20) -> DataFrame:
    """Add ``name``: the 0-based position of each line in (file, row) order within its group.

    ``group`` is an integer expression (a publication year); null groups form one group. Files
    are ordered by binary text order, rows numerically. The result does not depend on the
    partitioning of ``df``.
    """
    group_col = F.col(group) if isinstance(group, str) else group
    # One key column for the window and the join, so the lines are shuffled once for both. Null fields
    # of a struct are equal, so a line without a file or row is numbered too (nulls sort first).
    bucket = F.struct(F.coalesce(group_col.cast("int"), F.lit(_NULL_GROUP)).alias("grp"), F.col(file_col).alias("file"),
                      F.floor(F.col(row_col) / F.lit(bucket_rows)).alias("nth"))
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_bucket.grp").orderBy("_bucket.file", "_bucket.nth").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(row_col)
    # Numbered before the join, which then finds the lines sorted.
    numbered = keyed.withColumn("_nth", F.row_number().over(within))
    return (numbered.join(offsets, "_bucket")
                    .withColumn(name, (F.col("_offset") + F.col("_nth") - 1).cast("long"))
                    .drop("_bucket", "_offset", "_nth"))
