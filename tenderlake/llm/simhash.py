"""Groups of near-equal documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all four-word
shingles. Fingerprints are linked at few differing bits, so six blocks of bits always hold two that
agree: each pair of blocks is a bucket in which linked fingerprints meet. Within a bucket, a table
holds every fingerprint's distance to a fixed set of reference fingerprints. By the triangle
inequality, two fingerprints whose distances to any reference differ by more than the limit can't
be linked; the others are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderlake.llm.batches import text_slices, whole_runs
from tenderlake.llm.cells import distinct_cells
from tenderlake.operators.components import components
from tenderlake.session import materialize

SHINGLE_WORDS = 4
SEED = 42
DISTANCE = 4
PIVOTS = 24
# Hashes whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text with A to Z in lower case; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    reach = min(SHINGLE_WORDS, len(words)) - 1
    spans = zip(starts[:len(words) - reach].tolist(), ends[reach:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), COUNTED):
        part = hashes[first:first + COUNTED].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``id`` and the fingerprint ``print`` (a signed 64-bit number) of every ``text``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = pc.fill_null(part["text"], "").cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([part["id"], pa.array(prints)], ["id", "print"])

    return docs.mapInArrow(mark, f"id {dict(docs.dtypes)['id']}, print long")


def block_keys(value: Column, distance: int = DISTANCE) -> Column:
    """One bucket for each pair of ``distance`` + 2 blocks of bits. Values that differ in at most
    ``distance`` bits have a bucket in common."""
    edges = np.linspace(0, 64, distance + 3).astype(int).tolist()
    blocks = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return F.array(*[F.xxhash64(F.lit(n), a, b) for n, (a, b) in enumerate(combinations(blocks, 2))])


def linked(cells: np.ndarray, prints: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For fingerprints sorted by cell, the position of one that each is connected with by links
    inside its cell; its own position if it is the first of its group."""
    pivots = np.random.default_rng(13).integers(0, 2 ** 63, PIVOTS, dtype=np.uint64) << np.uint64(1)
    table = [np.bitwise_count(prints ^ pivot).astype(np.int8) for pivot in pivots]
    root = np.arange(len(prints))
    for step in range(1, len(prints)):
        left = np.flatnonzero(cells[step:] == cells[:-step])
        if not len(left):
            break
        left = left[root[left] != root[left + step]]
        for column in table:
            left = left[np.abs(column[left] - column[left + step]) <= distance]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= distance]
        for a, b in zip(left.tolist(), (left + step).tolist(), strict=True):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while len(left) and (root[root] != root).any():
            root = root[root]
    return root


def print_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect every two different fingerprints of ``print`` with at most
    ``distance`` differing bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_runs(batches, "cell"):
            members = cells["member"].to_numpy()
            root = linked(cells["cell"].to_numpy(), members.view(np.uint64), distance)
            found = root != np.arange(len(root))
            yield pa.record_batch([pa.array(members[found]), pa.array(members[root[found]])], ["a", "b"])

    cells = distinct_cells(prints.select(F.explode(block_keys(F.col("print"), distance)).alias("bucket"), F.col("print").alias("member")))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", distance: int = DISTANCE) -> DataFrame:
    """Group the documents whose fingerprints are connected by steps of at most ``distance`` bits.

    Returns one row per document: its id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` (the smallest id of its group). Null, empty and blank texts have the
    fingerprint zero and are linked like any other; texts under four words are one shingle.
    Repeated rows and ids are returned row by row; rows without an id take part but name no group,
    so a group without any id has a null one. Other columns are ignored; an empty table gives no
    rows."""
    marked = materialize(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "fingerprints")
    prints = materialize(marked.groupBy("print").agg(F.min("id").alias("first")), "distinct_fingerprints")
    joined = components(print_links(prints, distance)).withColumnRenamed("node", "print")
    grouped = materialize(prints.join(joined, "print", "left").withColumn("component", F.coalesce("component", "print")), "print_groups")
    named = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return (marked.join(named.select("print", "component_id"), "print")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
