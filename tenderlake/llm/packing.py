"""Packing of tokenised documents into training sequences of a fixed length.

Pieces of equal length are interchangeable, so the sequences are planned from the number of
pieces of each length alone, a table no longer than a sequence. The plan lists which lengths a
sequence is made of and how many such sequences there are. Each sequence is filled greedily, the
longest fitting piece first; then its smallest piece gives way to the two unpacked pieces that fill
the gap it leaves best, if they fill it better. The pieces are then numbered within their length
and each takes the place that the plan has for its number.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from tenderlake.llm.batches import text_slices
from tenderlake.llm.numbering import numbered
from tenderlake.session import materialize

SEQUENCE = 2048
# How byte-level tokenizers cut a text before they merge anything.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoding(tokenizer_json: str) -> Encoding:
    """The byte-level tokenizer of a tokenizer file. Its tokens are written with one character for
    each byte: printable ones stand for themselves, all others for those from U+0100 on, in order."""
    described = json.loads(tokenizer_json)
    plain = [b for b in range(256) if 32 < b < 127 or 160 < b != 173]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
    return Encoding("tokenizer", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, limit: int = SEQUENCE) -> DataFrame:
    """Tokenise ``text`` and cut it into pieces of ``limit`` tokens, of which the first may be
    shorter. ``id``, ``piece``, ``start``, ``length`` and the piece's ``ids`` (little-endian
    unsigned 32-bit numbers). Every text ends with ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = byte_encoding(tokenizer_json), int(end_id).to_bytes(4, "little")
        for part in text_slices(batches, "text"):
            columns = [[] for _ in range(5)]
            for key, text in zip(part["id"].to_pylist(), pc.fill_null(part["text"], "").to_pylist(), strict=True):
                ids = encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                first = total % limit or limit
                starts = [0, *range(first, total, limit)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    for column, value in zip(columns, (key, piece, start, stop - start, ids[4 * start:4 * stop]), strict=True):
                        column.append(value)
            kinds = (part.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  ["id", "piece", "start", "length", "ids"])

    return docs.mapInArrow(cut, f"id {dict(docs.dtypes)['id']}, piece int, start long, length long, ids binary")


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Plan sequences for ``counts[n]`` pieces of each length n, up to the sequence's own length.

    Yields how many sequences are made alike, and their pieces as (length, number)."""
    counts, limit = counts.astype(np.int64), len(counts) - 1
    lengths = np.arange(limit + 1)
    while counts.any():
        longest = np.maximum.accumulate(np.where(counts > 0, lengths, 0))
        used: dict[int, int] = {}
        gap = limit
        length = int(longest[gap])
        while length:
            used[length] = min(int(counts[length]), gap // length)
            gap -= length * used[length]
            length = int(longest[min(gap, length - 1)])
        if sum(used.values()) > 1 and gap:
            small = min(used)
            room = gap + small
            left = counts.copy()
            left[list(used)] -= list(used.values())
            longest = np.maximum.accumulate(np.where(left > 0, lengths, 0))
            one = np.flatnonzero(left[:room + 1])
            two = longest[np.minimum(one, room - one)]
            lone = (two == one) & (left[one] < 2)
            two[lone] = longest[np.minimum(one[lone] - 1, room - one[lone])]
            both = np.where(two > 0, one + two, 0)
            if len(both) and both.max() > small:
                best = int(both.argmax())
                used[small] -= 1
                for length in (int(one[best]), int(two[best])):
                    used[length] = used.get(length, 0) + 1
        used = {length: n for length, n in sorted(used.items(), reverse=True) if n}
        times = min(int(counts[length]) // n for length, n in used.items())
        for length, n in used.items():
            counts[length] -= n * times
        yield times, list(used.items())


def places(counts: np.ndarray) -> np.ndarray:
    """The plan as columns (length, first number of the piece, sequences made alike, first
    sequence, offset), by length and number."""
    taken, sequence, out = np.zeros(len(counts), np.int64), 0, []
    for times, pieces in best_two_fit(counts):
        offset = 0
        for length, n in pieces:
            out.append((length, taken[length], times, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(out), np.int64).reshape(-1, 5).T


def packed(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
           limit: int = SEQUENCE, checksum: bool = False) -> DataFrame:
    """Tokenise documents and pack them into as few sequences of ``limit`` tokens as the method
    finds.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start`` (its place in the
    document), ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset`` (its place in the sequence, gapless from 0). With ``checksum``, ``ids_crc32`` takes the
    place of the ids, which then aren't stored. Null and empty texts are a piece of the
    end id alone. Repeated rows and ids are packed row by row; other columns are ignored; an empty
    table gives no rows."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = token_pieces(texts, tokenizer_file, end_id, limit)
    if checksum:
        pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(limit + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    length_of, first_of, times_of, sequence_of, offset_of = places(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lengths are below 2^22 and numbers within a length below 2^41.
        keys = (length_of << 41) + first_of
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            at = np.searchsorted(keys, (length << 41) + number, side="right") - 1
            copy, sequence = np.divmod(number - first_of[at], times_of[at])
            yield pa.record_batch([batch["row"], pa.array(sequence_of[at] + sequence), pa.array(offset_of[at] + copy * length)],
                                  ["row", "sequence_id", "offset"])

    placed = (numbered(pieces.select("length", "row"), "length", "number")
              .select("row", "length", F.col("number").cast("long").alias("number"))
              .mapInArrow(place, "row long, sequence_id long, offset long"))
    return pieces.join(placed, "row").drop("row").withColumnRenamed("id", id_col)
