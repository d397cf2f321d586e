"""Token counts of whole texts, each distinct word being tokenised once.

Every partition turns its texts into blocks: the block's distinct words, and per document the
numbers and frequencies of the words it holds. Only the words travel, those of a block that share a
hash group as one text. Each distinct word of a group is counted by the tokenizer once, the counts
return to the blocks, and a document's tokens are the sum of its words' counts times their
frequencies. No token id is kept.

A word is what stands between spaces, tabs and line breaks. That suits tokenizers that never merge
across such white space and drop it, as those with a splitting pattern without white space do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlake.llm.batches import text_slices
from tenderlake.session import materialize

# Text of a block: its words and numbers fit in a task many times over.
BLOCK_BYTES = 16 << 20
# Groups that words are dealt into by hash.
GROUPS = 2048


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32 in few bytes: their lowest bytes first, then the next, all compressed."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unsqueezed(content: bytes, count: int) -> np.ndarray:
    whole = pa.decompress(content, 4 * count, codec="zstd", asbytes=True)
    return np.frombuffer(whole, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def word_blocks(docs: DataFrame) -> DataFrame:
    """One row per block: ``block``, its documents (``id``, ``n_bytes``, ``stop``: where the
    document's entries end), the entries (``word``, as steps from one number to the next within a
    document, and ``times``), and ``groups`` of its distinct words, numbered in this order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", BLOCK_BYTES):
            texts = pc.fill_null(part["text"], "")
            split = pc.ascii_split_whitespace(texts)
            starts = split.offsets.to_numpy().astype(np.int64)
            coded = split.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
            words = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
            group = pd.util.hash_array(words, categorize=False) % GROUPS
            order = np.argsort(group, kind="stable")
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            codes, starts = number[coded.indices.to_numpy()], starts - starts[0]
            entries = [np.unique(codes[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            word = np.concatenate([np.diff(e[0], prepend=0) for e in entries])
            times = np.concatenate([e[1] for e in entries])
            stops = np.cumsum([len(e[0]) for e in entries]).astype(np.int32)
            present, first = np.unique(group[order], return_index=True)
            ends = [*first[1:].tolist(), len(order)]
            groups = [{"group": g, "words": " ".join(words[order[a:b]])} for g, a, b in zip(present.tolist(), first.tolist(), ends, strict=True)]
            lists = [part["id"], pc.binary_length(texts).cast(pa.int64()), pa.array(stops),
                     pa.array(groups, pa.struct([("group", pa.int32()), ("words", pa.string())]))]
            ids, n_bytes, stop, groups = (pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in lists)
            yield pa.record_batch([ids, n_bytes, stop, pa.array([squeezed(word)]), pa.array([squeezed(times)]), groups],
                                  ["id", "n_bytes", "stop", "word", "times", "groups"])

    kind = dict(docs.dtypes)["id"]
    blocks = docs.mapInArrow(pack, f"id array<{kind}>, n_bytes array<long>, stop array<int>, word binary, times binary, "
                                   "groups array<struct<group: int, words: string>>")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def piece_counts(groups: DataFrame, tokenizer_json: str) -> DataFrame:
    """The number of tokens, without added special ones, of every word of a ``group`` in a
    ``block``, as ``pieces`` (numbers of one or four bytes). The blocks' words of one group come
    together, and each is tokenised once for all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core. The tokenizer's own threads would each keep memory from task to task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {}
        current = None
        for batch in batches:
            pieces = []
            for group, joined in zip(batch["group"].to_pylist(), batch["words"], strict=True):
                if group != current:
                    known, current = {}, group
                words = joined.as_py().split(" ")
                new = list(set(words).difference(known))
                coded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
                known.update(zip(new, map(len, coded), strict=True))
                counts = np.array([known[w] for w in words], "<u4")
                pieces.append((counts.astype(np.uint8) if counts.max() < 256 else counts).tobytes())
            yield pa.record_batch([batch["block"], batch["group"], pa.array(pieces, pa.binary())], ["block", "group", "pieces"])

    return (groups.repartition("group").sortWithinPartitions("group")
            .mapInArrow(count, "block long, group int, pieces binary"))


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """Count the tokens of every text with the tokenizer of ``tokenizer_file``.

    Returns one row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). Null and empty texts have none. Repeated rows and ids are
    counted row by row; other columns are ignored; an empty table gives no rows."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    blocks = materialize(word_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "word_blocks")
    sizes = F.transform("groups", lambda g: F.length(g.words) - F.length(F.replace(g.words, F.lit(" "), F.lit(""))) + 1)
    by_block = (piece_counts(blocks.select("block", F.inline("groups")), tokenizer_json).groupBy("block")
                .agg(F.sort_array(F.collect_list(F.struct("group", "pieces"))).alias("counts")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n_bytes, stops, words = (batch[c][row].values for c in ("id", "n_bytes", "stop", "words"))
                stops = stops.to_numpy().astype(np.int64)
                total = np.zeros(len(stops), np.int64)
                if stops[-1]:
                    counts = batch["counts"][row].values.field("pieces").to_pylist()
                    pieces = np.concatenate([np.frombuffer(c, np.uint8 if len(c) == n else "<u4").astype(np.int64)
                                             for c, n in zip(counts, words.to_pylist(), strict=True)])
                    word, times = (unsqueezed(batch[c][row].as_py(), stops[-1]) for c in ("word", "times"))
                    steps, starts = np.cumsum(word), np.concatenate([[0], stops[:-1]])
                    before = np.concatenate([[0], steps])[starts]
                    running = np.concatenate([[0], np.cumsum(pieces[steps - np.repeat(before, stops - starts)] * times)])
                    total = np.diff(running[stops], prepend=0)
                yield pa.record_batch([ids, n_bytes, pa.array(total)], ["id", "n_bytes", "n_tokens"])

    kind = dict(docs.dtypes)[id_col]
    rows = (blocks.withColumn("words", sizes).drop("groups").join(by_block, "block", "left").drop("block")
            .mapInArrow(add_up, f"id {kind}, n_bytes long, n_tokens long"))
    return rows.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
