"""Removal of exact copies, with very frequent texts taken out of the shuffle.

A Misra-Gries summary of every partition's digests, merged into one of the same bounded size,
names every digest that may exceed its share of the rows. Their exact counts are then taken, and
the confirmed ones, at most as many as the summary holds, are broadcast: rows of those texts get
their result where they are. All other digests go through an ordinary shuffle, in which no key
holds more than that share.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.session import materialize

# A digest with more than one in so many rows is kept out of the shuffle.
COUNTERS = 1000


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and every other character as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reduced(counts: dict[str, int], size: int) -> dict[str, int]:
    """The Misra-Gries step: lower all counts by the (size + 1)-th largest and keep those above
    zero, at most ``size``."""
    if len(counts) <= size:
        return counts
    cut = sorted(counts.values(), reverse=True)[size]
    return {key: n - cut for key, n in counts.items() if n > cut}


def merged(left: dict[str, int], right: dict[str, int], size: int) -> dict[str, int]:
    """One summary for the rows of two."""
    return reduced({key: left.get(key, 0) + right.get(key, 0) for key in left.keys() | right.keys()}, size)


def frequent_candidates(df: DataFrame, column: str, size: int = COUNTERS) -> list[str]:
    """At most ``size`` values, among them every one with more than 1/(size + 1) of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: dict[str, int] = {}
        for batch in batches:
            counted = pc.value_counts(batch[column])
            pairs = zip(counted.field("values").to_pylist(), counted.field("counts").to_pylist(), strict=True)
            summary = merged(summary, dict(pairs), size)
        yield pa.record_batch([list(summary), list(summary.values())],
                              pa.schema([(column, pa.string()), ("n", pa.int64())]))

    parts = df.select(column).mapInArrow(summarise, f"`{column}` string, n long").rdd
    summaries = parts.mapPartitions(lambda rows: [{row[0]: row[1] for row in rows}])
    return list(summaries.treeAggregate({}, lambda a, b: merged(a, b, size), lambda a, b: merged(a, b, size)))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 counters: int = COUNTERS) -> DataFrame:
    """Find the documents whose texts are equal but for the case of A to Z.

    Returns one row per document: its id, ``keep_id`` (the largest id of its group),
    ``group_size``, ``kept`` (whether it is the row that stays) and ``text_sha256`` (of the
    normalised text). Null texts count as empty and form a group with empty ones. Rows that
    repeat an id as well as the text count towards the size and one of them is kept; a group
    without any id keeps one row. Other columns are ignored; an empty table gives no rows."""
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("digest"),
                                   F.monotonically_increasing_id().alias("row")), "digests")
    total = rows.count()
    group = F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size")
    candidates = frequent_candidates(rows, "digest", counters)
    winners = (rows.where(F.col("digest").isin(candidates)).groupBy("digest").agg(*group)
               .where(F.col("group_size") * (counters + 1) > total))
    hot = materialize(winners, "frequent")
    heavy = rows.join(F.broadcast(hot), "digest")
    rest = rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti")
    light = rest.join(rest.groupBy("digest").agg(*group), "digest")
    return (heavy.unionByName(light)
            .select(F.col("id").alias(id_col), F.col("last.id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("last.row")).alias("kept"), F.col("digest").alias("text_sha256")))
