"""Wrapping releases into release packages of bounded size and publishing them as JSON.

A package is one Spark row, so the releases of a whole year must never be gathered into one.
Releases are cut into chunks of at most ``max_releases`` by their ordinal, and every chunk is a
complete package; the memory of a task is bounded by the chunk size, not the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKAGE_END = "]}"


def package_fields(meta: dict, extra: dict | None = None) -> list[Column]:
    """The fields of a package ahead of its releases."""
    fields = [F.lit(meta["uri"]).alias("uri"),
              F.lit(meta["published_date"]).alias("publishedDate"),
              F.struct(F.lit(meta["publisher"]).alias("name")).alias("publisher")]
    for key, value in (extra or {}).items():
        fields.append(F.lit(value).alias(key))
    fields.append(F.array(*[F.lit(e) for e in meta.get("extensions", [])]).alias("extensions"))
    return fields


def package_head(meta: dict, extra: dict | None = None) -> Column:
    """The JSON text of a package up to its first release."""
    return F.concat(F.rtrim(F.to_json(F.struct(*package_fields(meta, extra))), F.lit("}")), F.lit(',"releases":['))


def package_documents(releases: DataFrame, by: str, ordinal: str, max_releases: int,
                      meta: dict, release: str = "release", extra: dict | None = None,
                      json_releases: bool = False) -> DataFrame:
    """One row per (``by``, chunk): ``release_count`` and ``document``, the package as JSON.

    ``meta`` gives ``uri``, ``publisher``, ``published_date`` and ``extensions``; ``extra`` adds
    further top-level package fields (version, license, publicationPolicy). Releases appear in
    ``ordinal`` order. With ``json_releases`` the release column already holds JSON text, so
    releases of different shapes can share a package."""
    if max_releases < 1:
        raise ValueError("max_releases must be at least 1")
    chunk = F.floor(F.col(ordinal) / F.lit(max_releases)).cast("long").alias("chunk")
    grouped = releases.groupBy(F.col(by), chunk).agg(
        F.count(F.lit(1)).alias("release_count"),
        F.sort_array(F.collect_list(F.struct(F.col(ordinal).alias("k"), F.col(release).alias("r")))).alias("_items"))
    fields = package_fields(meta, extra)
    if json_releases:
        body = F.array_join(F.transform("_items", lambda x: x["r"]), ",")
        document = F.concat(package_head(meta, extra), body, F.lit(PACKAGE_END))
        return grouped.select(by, "chunk", "release_count", document.alias("document"))
    fields.append(F.transform("_items", lambda x: x["r"]).alias("releases"))
    return grouped.select(by, "chunk", "release_count", F.to_json(F.struct(*fields)).alias("document"))


def write_packages(packages: DataFrame, path: str, by: str) -> None:
    """Write each package as one JSON document (one line of text), in one folder per ``by``
    value. Only the ``by`` values present are replaced, so re-running one of them leaves the
    others as they were."""
    (packages.repartition(by, "chunk").sortWithinPartitions(by, "chunk").select(by, "document")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).text(path))
