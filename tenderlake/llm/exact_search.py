"""Exact top-k search by inner product, a term at a time.

Vectors become sparse integer rows. Candidates are packed into blocks as postings: for every
dimension, the candidates with a weight there. A block of queries goes through a block of
candidates dimension by dimension, each query's weight scattering the weighted postings into a
dense array of scores. The best of every block are picked by partial selection and merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.session import materialize

# Rows of a block of candidates and of queries: the score array has their product.
CANDIDATES, QUERIES = 4096, 1024
SCALE = 256


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; null for vectors with null or non-finite ones."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack ``id`` and ``weights`` into rows of at most ``size`` vectors: the ids and the
    non-zero entries, ordered by dimension (``dim``, ``place``, ``weight``)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lists = part["weights"]
                ends = lists.offsets.to_numpy()
                lengths = np.diff(ends)
                weight = lists.values.to_numpy()[ends[0]:ends[-1]]
                place = np.repeat(np.arange(len(lengths)), lengths)
                dim = np.arange(len(weight)) - np.repeat(ends[:-1] - ends[0], lengths)
                order = np.lexsort((place, dim))
                order = order[weight[order] != 0]
                columns = [part["id"], *(pa.array(x[order]) for x in (dim, place, weight))]
                yield pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                                      ["id", "dim", "place", "weight"])

    return vectors.mapInArrow(pack, "id array<long>, dim array<long>, place array<long>, weight array<long>")


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query, exactly.

    Both tables hold an integer id and a vector; components are scaled to integers, so scores
    have no rounding. A candidate with the query's own id is left out; ties go to the smaller id.
    Returns ``query_id``, ``rank`` (from 1), the candidate's id and ``score``; fewer rows where
    there are fewer candidates. Vectors that are null or hold null or non-finite components, and
    rows without an id, take no part. Shorter vectors are read as if followed by zeros. Repeated
    candidates keep one rank each; repeated queries count once. Other columns are ignored."""

    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col)).alias("weights"))
                .where("id is not null and weights is not null"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_id, q_dim, q_place, q_weight, c_id, c_dim, c_place, c_weight = (
                    batch[c][row].values.to_numpy() for c in
                    ("q_id", "q_dim", "q_place", "q_weight", "id", "dim", "place", "weight"))
                scores = np.zeros((len(q_id), len(c_id)), np.int64)
                for dim in np.unique(q_dim):
                    of_q = slice(*np.searchsorted(q_dim, [dim, dim + 1]))
                    of_c = slice(*np.searchsorted(c_dim, [dim, dim + 1]))
                    places, weights = c_place[of_c], c_weight[of_c]
                    for place, weight in zip(q_place[of_q].tolist(), q_weight[of_q].tolist(), strict=True):
                        if len(places) == len(c_id):
                            scores[place] += weight * weights
                        else:
                            scores[place, places] += weight * weights
                found = []
                for place, own in enumerate(q_id.tolist()):
                    others = np.flatnonzero(c_id != own)
                    if len(others) > k:
                        reached = scores[place, others]
                        least = np.partition(reached, len(others) - k)[len(others) - k]
                        others = others[reached >= least]
                    best = others[np.lexsort((c_id[others], -scores[place, others]))[:k]]
                    found.append((np.full(len(best), own), c_id[best], scores[place, best]))
                yield pa.record_batch([np.concatenate(x) for x in zip(*found, strict=True)], ["query_id", "id", "score"])

    asked = blocks(usable(queries).dropDuplicates(["id"]), QUERIES)
    asked = materialize(asked.toDF(*(f"q_{c}" for c in asked.columns)), "query_blocks")
    searched = materialize(blocks(usable(candidates), CANDIDATES), "candidate_blocks")
    # Every block of the stated queries meets every block of candidates: a few rows of each.
    best = asked.crossJoin(searched).mapInArrow(score, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
