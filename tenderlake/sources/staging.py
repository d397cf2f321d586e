"""Headed CSV staging of flat, path-named tables, one folder per partition value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options that make the CSV round trip exact: spaces are kept, empty text is written quoted and
# so stays apart from null, and quoted cells may span lines.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_flat_csv(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` as headed CSV below ``path``, one folder per value of ``by``, replacing only
    the values present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
     .partitionBy(by).csv(path))


def read_flat_csv(spark: SparkSession, path: str, schema: StructType, by: str) -> DataFrame:
    """Read a staged table back under its declared schema, columns in the original order."""
    read_opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("emptyValue", "nullValue")}
    # Only an unquoted empty cell is null; a quoted empty cell keeps its empty text.
    df = (spark.read.options(**read_opts).option("emptyValue", "").option("nullValue", "\u0001")
          .schema(schema).csv(path))
    return df.select(*[f"`{f.name}`" for f in schema.fields])
