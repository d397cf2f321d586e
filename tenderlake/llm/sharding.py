"""Shards of nearly equal bytes, with all copies of a text in one shard.

Multi-way Karmarkar-Karp differencing: a partial partition holds one sum per shard. The two
partial partitions with the largest spread are combined, the largest sum of one with the smallest
of the other, until one is left. Groups of copies are dealt into buckets of bounded size, each
differenced in a task of its own. Groups too large for a bucket to even out are placed before; every
bucket then starts from its part of the shards' loads and fills up what these left uneven.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import runs
from tenderlake.llm.numbering import numbered
from tenderlake.session import materialize

BUCKET_GROUPS = 10_000
# A group is large from one part in so many of a bucket's share of a shard.
LARGE = 10


def differenced(partials: np.ndarray) -> np.ndarray:
    """The shard of every entry of ``partials`` (one row per partial partition, one column per
    entry), such that each row's entries go to different shards and the shards' sums are close."""
    count, shards = partials.shape
    orders = np.argsort(-partials, axis=1, kind="stable")
    sums = np.take_along_axis(partials, orders, axis=1).tolist()
    heap = [(s[-1] - s[0], i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        added = [a + b for a, b in zip(sums[left], reversed(sums[right]), strict=True)]
        places = sorted(range(shards), key=added.__getitem__, reverse=True)
        joined.append((left, right, places))
        sums[left] = sums[right] = None
        sums.append([added[p] for p in places])
        heapq.heappush(heap, (sums[-1][-1] - sums[-1][0], len(sums) - 1))
    # From the last combination back to the rows: where each place of a partial partition ends up.
    ends: list = [None] * len(sums)
    if sums:
        ends[-1] = list(range(shards))
    for node in range(len(joined) - 1, -1, -1):
        left, right, places = joined[node]
        own, ends[count + node] = ends[count + node], None
        of = [0] * shards
        for place, end in zip(places, own, strict=True):
            of[place] = end
        ends[left], ends[right] = of, of[::-1]
    out = np.empty_like(orders)
    if count:
        np.put_along_axis(out, orders, np.array(ends[:count]), axis=1)
    return out


def assigned(groups: DataFrame, shards: int, bucket_groups: int = BUCKET_GROUPS) -> DataFrame:
    """The ``shard`` of every group: ``digest`` and ``bytes`` in, ``digest``, ``bytes`` and ``shard``
    out. ``groups`` is a stored table."""
    count, total = groups.agg(F.count(F.lit(1)), F.sum("bytes")).first()
    buckets = max(1, -(-count // bucket_groups))
    # A bucket can only even out groups well below its own share of a shard. The larger ones are
    # fewer than LARGE times the number of shards and buckets, and go first.
    bound = total // (buckets * shards * LARGE) if buckets > 1 else total
    large, loads = None, [0] * shards
    if buckets > 1:
        large = assigned(materialize(groups.where(F.col("bytes") > bound), "large_groups"), shards, bucket_groups)
        for row in large.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect():
            loads[row.shard] = row.bytes

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in runs(batches, "bucket"):
            partials = np.zeros((bucket.num_rows + 1, shards), np.int64)
            # The bucket's part of what the shards hold already tells which sum is which shard's.
            # Rounded this way, the parts add up to the whole.
            partials[0] = (np.array(loads) + bucket["bucket"][0].as_py()) // buckets
            partials[1:, 0] = bucket["bytes"].to_numpy()
            ends = differenced(partials)
            shard = np.argsort(ends[0])[ends[1:, 0]].astype(np.int32)
            yield from pa.table({"digest": bucket["digest"], "bytes": bucket["bytes"], "shard": shard}).to_batches()

    dealt = groups.where(F.col("bytes") <= bound).withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    small = materialize(dealt.repartition("bucket").sortWithinPartitions("bucket", F.desc("bytes"), "digest")
                        .mapInArrow(split, "digest string, bytes long, shard int"), "shard_parts")
    return small.union(large) if large is not None else small


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards so that their bytes are nearly equal.

    A document's ``size`` is the UTF-8 length of its text plus one, for a separator. Equal texts
    share a shard; a group of copies larger than a shard's share therefore makes that shard
    larger. Returns one row per document: its id, ``size``, ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (gapless from 0 within the shard). Null texts count as empty. Repeated ids are
    treated row by row; other columns are ignored; an empty table gives no rows."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("digest"),
                                   F.monotonically_increasing_id().alias("row")), "sizes")
    groups = materialize(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "text_groups")
    placed = materialize(rows.join(assigned(groups, shards).drop("bytes"), "digest").drop("digest"), "shards")
    return numbered(placed, "shard", "slot").select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                                                    F.col("slot").cast("long").alias("slot"))
