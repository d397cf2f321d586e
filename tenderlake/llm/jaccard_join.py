"""Similarity join of documents on their word shingles.

1. Each text becomes a set of shingles and a MinHash signature. Texts with equal sets form one
   class; only the class's smallest id is compared from then on.
2. Representatives that share a band of their signatures meet in bounded cells. There their
   MinHash values are compared a few at a time; a pair is dropped as soon as the posterior
   probability that its similarity reaches the threshold falls below the tolerance.
3. What survives connects representatives into families. Within each family every pair's exact
   Jaccard similarity is computed, in cells again, and counted; pairs are never written out.

A pair at the threshold is missed with a probability of about the tolerance per comparison step
plus 1 in 13,000 for the bands; pairs above it are missed far less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import runs, text_slices
from tenderlake.llm.cells import dealt, distinct_cells
from tenderlake.operators.components import components
from tenderlake.llm.shingles import (THRESHOLD, forest, minhash_draws, minhash_with, mixed, shingle_sets,
                                     similar_pairs)
from tenderlake.session import materialize

BANDS, BAND_ROWS = 24, 5
TOLERANCE = 1e-4
STEP = 15


def fewest_matches(size: int, step: int, threshold: float, tolerance: float) -> dict[int, int]:
    """After each ``step`` of ``size`` compared values, the fewest matches with which a pair may
    go on: with a uniform prior, the similarity given m matches of n has the posterior
    Beta(m + 1, n - m + 1), whose mass from ``threshold`` on is that of at most m successes in
    n + 1 trials."""
    out = {}
    for n in range(step, size + 1, step):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def plausible_pairs(signatures: np.ndarray, fewest: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of ``signatures`` that pass every step of :func:`fewest_matches`."""
    kept = []
    for row in range(len(signatures) - 1):
        others, matches, start = np.arange(row + 1, len(signatures)), 0, 0
        for stop, least in fewest.items():
            matches = matches + (signatures[others, start:stop] == signatures[row, start:stop]).sum(axis=1)
            going = matches >= least
            others, matches, start = others[going], matches[going], stop
            if not len(others):
                break
        kept.append(np.stack([np.full(len(others), row), others]))
    left, right = np.concatenate(kept, axis=1)
    return left, right


def signatures(docs: DataFrame) -> DataFrame:
    """``id``, a digest of the shingle set, the signature (16 bits a value) and its band keys.
    Texts without words have nulls instead."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = minhash_draws(BANDS * BAND_ROWS)
        salt = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        for part in text_slices(batches, "text"):
            digests, signs, bands = [], [], []
            for shingles in shingle_sets(part["text"]):
                if not len(shingles):
                    digests.append(None), signs.append(None), bands.append(None)
                    continue
                values = minhash_with(shingles, draws)
                keys = salt
                for column in values.reshape(BANDS, BAND_ROWS).T:
                    keys = mixed(keys + column)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signs.append(values.astype("<u2").tobytes())
                bands.append(keys.view(np.int64))
            yield pa.record_batch([part["id"], pa.array(digests, pa.binary()), pa.array(signs, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))], ["id", "digest", "signature", "bands"])

    return docs.mapInArrow(sign, "id long, digest binary, signature binary, bands array<long>")


def families(representatives: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """(``node``, ``component``) of the representatives linked by plausible pairs."""
    fewest = fewest_matches(BANDS * BAND_ROWS, STEP, threshold, tolerance)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, "cell"):
            members = cell["member"].to_numpy()
            signs = np.stack([np.frombuffer(s, "<u2") for s in cell["signature"].to_pylist()])
            edges = forest(len(members), *plausible_pairs(signs, fewest))
            if edges:
                ends = members[np.array(edges)]
                yield pa.record_batch([ends[:, 0], ends[:, 1]], ["a", "b"])

    cells = distinct_cells(representatives.select(F.explode("bands").alias("bucket"), F.col("id").alias("member")))
    signed = cells.join(representatives.select(F.col("id").alias("member"), "signature"), "member")
    return components(signed.repartition("cell").sortWithinPartitions("cell").mapInArrow(prune, "a long, b long"))


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Exact comparison within families. ``members``: ``bucket`` (the family), ``id``, ``copies``,
    ``digest`` and ``text``. Returns, per cell and member with a partner, the documents it links
    to and a member that it is connected with."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, "cell"):
            ids, copies, lanes = (cell[c].to_numpy() for c in ("id", "copies", "lane"))
            left, right = similar_pairs(shingle_sets(cell["text"].combine_chunks()), threshold)
            # The pairs within a lane belong to the lane's own cell.
            if cell["left"][0].as_py() != cell["right"][0].as_py():
                across = lanes[left] != lanes[right]
                left, right = left[across], right[across]
            if not len(left):
                continue
            links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
            root = np.arange(len(ids))
            for a, b in forest(len(ids), left, right):
                root[a] = b
            found = links > 0
            yield pa.record_batch([ids[found], links[found].astype(np.int64), ids[root[found]]],
                                  ["id", "links", "near"])

    cells = (dealt(members, "bucket", "id").withColumn("cell", F.xxhash64("bucket", "left", "right"))
             .select("cell", "left", "right", "lane", "id", "copies", "text"))
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "id long, links long, near long"))


def jaccard_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                  tolerance: float = TOLERANCE) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per document: its id, ``class_id`` (the smallest id of all documents
    connected with it by links; its own if it has none) and ``links`` (the number of other
    documents it is linked to, copies included). Ids are integers and identify a text.

    Null and empty texts link to nothing. Texts under five words link to equal ones. Rows without
    an id are returned with a null class and no links. Where rows repeat an id, one row per
    row given is returned and each counts as a copy; with different texts under one id the
    result covers one of them. Other columns are ignored; an empty table gives no rows."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(signatures(docs), "signatures")
    classes = (signed.where("id is not null and digest is not null").groupBy("digest")
               .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    representatives = materialize(
        signed.join(classes, "digest").where("id = first").dropDuplicates(["id"]).select("id", "copies", "signature", "bands"),
        "representatives")
    family = families(representatives, threshold, tolerance)
    named = family.union(family.select("component", "component").distinct()).toDF("id", "bucket")
    texts = docs.join(named.join(representatives.select("id", "copies"), "id"), "id").dropDuplicates(["id"])
    linked = materialize(exact_links(texts, threshold), "links")
    joined = components(linked.select(F.col("id").alias("a"), F.col("near").alias("b")))
    found = (linked.groupBy("id").agg(F.sum("links").alias("links"))
             .join(joined.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("id").alias("first"), "links", F.coalesce("component", "id").alias("class_id")))
    by_digest = classes.join(found, "first", "left")
    return (signed.select("id", "digest").join(by_digest, "digest", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "first", "id").alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links")))
