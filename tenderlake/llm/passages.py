"""Removal of passages that repeat across documents.

Two kinds of passages are looked up:

* Runs of ``RUN_WORDS`` words, for copies that begin and end anywhere in a text. A run starts at the
  smallest shingle hash of every ``WINDOW`` words, so what stands before a copy has no say in how it
  is cut, and every copy of ``RUN_WORDS + WINDOW - 1`` words holds a run. Equal runs are repeats. They
  are widened as far as the words around them agree with those of the document that keeps them.
* Paragraphs of at least ``PARAGRAPH_WORDS`` words, for copies with edited words. Those whose MinHash
  values agree in a band are candidates; their exact Jaccard similarity on word shingles decides, and
  the links' connected components are classes of one paragraph.

The document with the smallest id keeps a passage and it is cut from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import runs, text_slices
from tenderlake.llm.cells import distinct_cells
from tenderlake.operators.components import components
from tenderlake.llm.shingles import (SHINGLE_WORDS, THRESHOLD, forest, minhash_draws, mixed, rolled, similar_pairs,
                                     word_hashes)
from tenderlake.session import materialize

# Two texts of 25 words that reach the threshold have 23 words in a row in common.
RUN_WORDS = 23
WINDOW = 13
PARAGRAPH_WORDS = 25
# A pair at the threshold is missed about three times in ten thousand.
BANDS, BAND_ROWS = 8, 2


def run_starts(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where runs start: at the smallest shingle of every ``WINDOW`` places of a text that leave
    room for a run."""
    out = [np.empty(0, np.int64)]
    for first, stop in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if stop - first >= RUN_WORDS:
            places = shingles[first:stop - RUN_WORDS + 1]
            lowest = np.lib.stride_tricks.sliding_window_view(places, min(WINDOW, len(places))).argmin(axis=1)
            lowest += np.arange(first, first + len(lowest))
            out.append(lowest[np.diff(lowest, prepend=-1) > 0])
    return np.concatenate(out)


def paragraphs(lines: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each paragraph and the one after its last, given the words at which lines
    start and the lines at which texts start.

    Every line is a paragraph, and so are the lines between two blank ones together. A text without
    blank lines is one paragraph only if all its lines are too short to be one."""
    start, stop = lines[:-1], lines[1:]
    filled = np.flatnonzero(stop > start)
    if not len(filled):
        return start[:0], stop[:0]
    opens = np.append(True, stop[:-1] == start[:-1])
    opens[texts[:-1]] = True
    first = np.flatnonzero(np.diff(np.cumsum(opens)[filled], prepend=-1))
    last = np.append(first[1:], len(filled)) - 1
    block_start, block_stop = start[filled[first]], stop[filled[last]]
    text = np.searchsorted(texts, filled[first], side="right") - 1
    apart = (block_start > lines[texts[text]]) | (block_stop < lines[texts[text + 1]])
    wrapped = np.maximum.reduceat((stop - start)[filled], first) < PARAGRAPH_WORDS
    block = (last > first) & (apart | wrapped)
    start, stop = np.append(start, block_start[block]), np.append(stop, block_stop[block])
    long = stop - start >= PARAGRAPH_WORDS
    return start[long], stop[long]


def passages(docs: DataFrame) -> DataFrame:
    """``id``, the words ``start`` to ``stop`` of each passage, its ``print`` (equal for equal
    runs, and for paragraphs with equal shingles) and the ``bands`` of a paragraph, null for a run."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = minhash_draws(BANDS * BAND_ROWS)
        for part in text_slices(batches, "text"):
            split = pc.split_pattern(pc.fill_null(part["text"], ""), "\n")
            texts = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
            hashes, lines, _ = word_hashes(split.flatten())
            if len(hashes) < RUN_WORDS:
                continue
            starts, shingles = lines[texts], rolled(hashes)

            def found(start: np.ndarray, stop: np.ndarray, prints: np.ndarray, bands: pa.Array) -> pa.RecordBatch:
                owner = np.searchsorted(starts, start, side="right") - 1
                return pa.record_batch([part["id"].take(pa.array(owner)), pa.array((start - starts[owner]).astype(np.int32)),
                                        pa.array((stop - starts[owner]).astype(np.int32)), pa.array(prints.view(np.int64)), bands],
                                       ["id", "start", "stop", "print", "bands"])

            start = run_starts(shingles, starts)
            prints = np.zeros(len(start), np.uint64)
            for step in [*range(0, RUN_WORDS - SHINGLE_WORDS, SHINGLE_WORDS), RUN_WORDS - SHINGLE_WORDS]:
                prints = mixed(prints + shingles[start + step])
            yield found(start, start + RUN_WORDS, prints, pa.nulls(len(start), pa.list_(pa.int64())))

            start, stop = paragraphs(lines, texts)
            if not len(start):
                continue
            # Every second sum or minimum of these pairs is that of a paragraph's shingles.
            pairs = np.stack([start, stop - SHINGLE_WORDS + 1], axis=1).ravel()
            padded = np.append(shingles, np.uint64(0))
            prints = mixed(np.add.reduceat(mixed(padded), pairs)[::2])
            values = [np.minimum.reduceat(padded * a + b, pairs)[::2] for a, b in draws.T]
            bands = [mixed(mixed(values[i] + np.uint64(i + 1)) + values[i + 1]) for i in range(0, len(values), BAND_ROWS)]
            flat = np.stack(bands, axis=1).ravel().view(np.int64)
            yield found(start, stop, prints, pa.ListArray.from_arrays(pa.array(np.arange(len(start) + 1) * BANDS, pa.int32()), flat))

    return docs.mapInArrow(find, "id long, start int, stop int, print long, bands array<long>")


def word_places(text: str, words: list[str]) -> Iterator[tuple[int, int]]:
    """Where each of a text's words stands in it."""
    at = 0
    for word in words:
        at = text.index(word, at)
        yield at, at + len(word)
        at += len(word)


def split_words(texts: pa.Array) -> list[list[str]]:
    return [[w for w in words if w] for words in pc.utf8_split_whitespace(texts).to_pylist()]


def classes(docs: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """(``print``, ``class``) of the passages in ``found`` that are linked to different ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, starts, _ = word_hashes(part["text"])
            shingles = rolled(hashes)
            prints, sets, owners = [], [], []
            for owner, first, places in zip(part["id"].to_pylist(), starts[:-1].tolist(), part["places"], strict=True):
                start, stop, of = (places.values.field(n).to_numpy() for n in ("start", "stop", "print"))
                prints.append(of)
                owners += [owner] * len(of)
                sets += [np.unique(shingles[first + a:first + b - SHINGLE_WORDS + 1]).tobytes()
                         for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
            yield pa.record_batch([np.concatenate(prints), pa.array(sets, pa.binary()), pa.array(owners, pa.int64())],
                                  ["member", "shingles", "owner"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, "cell"):
            sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"].to_pylist()]
            left, right = similar_pairs(sets, threshold)
            # Overlapping passages of one document are alike without being repeats.
            owner = cell["owner"].to_numpy()
            apart = owner[left] != owner[right]
            edges = forest(len(sets), left[apart], right[apart])
            if edges:
                ends = cell["member"].to_numpy()[np.array(edges)]
                yield pa.record_batch([ends[:, 0], ends[:, 1]], ["a", "b"])

    cells = materialize(distinct_cells(found.select("bucket", F.col("print").alias("member")).distinct()), "passage_cells")
    members = cells.select(F.col("member").alias("print")).distinct()
    one_of = found.groupBy("print").agg(F.min(F.struct("id", "start", "stop")).alias("at")).join(members, "print")
    places = (one_of.select("at.id", F.struct("at.start", "at.stop", "print").alias("place")).groupBy("id")
              .agg(F.collect_list("place").alias("places")))
    sets = docs.join(places, "id").mapInArrow(read, "member long, shingles binary, owner long").dropDuplicates(["member"])
    linked = (cells.join(sets, "member").repartition("cell").sortWithinPartitions("cell")
              .mapInArrow(compare, "a long, b long"))
    return components(linked).toDF("print", "class")


def around(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray, edge: int) -> np.ndarray:
    """16 bits of each of the ``WINDOW`` words before and after every run of a text, the nearest
    first. ``edge`` stands for words beyond the text."""
    padded = np.pad((hashes >> np.uint64(48)).astype(np.int32), WINDOW, constant_values=edge)
    steps = np.arange(WINDOW)
    return np.stack([padded[start[:, None] + WINDOW - 1 - steps], padded[stop[:, None] + WINDOW + steps]], axis=1)


def agreeing(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words from the first on agree. An edited word is passed where the four after it agree
    again and four of five do in total."""
    same, places = own == other, np.arange(1, WINDOW + 1)
    good = np.logical_and.accumulate(same, axis=-1)
    four = np.lib.stride_tricks.sliding_window_view(same, 4, axis=-1).all(axis=-1)
    good[..., 3:] |= four & (5 * np.cumsum(same, axis=-1) >= 4 * places)[..., 3:]
    return np.where(good, places, 0).max(axis=-1)


def surroundings(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """(``class``, ``around``): the words around the runs in ``kept`` (``class``, ``id``, ``start``
    and ``stop``), as :func:`around` gives them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, starts, _ = word_hashes(part["text"])
            for row, places in enumerate(part["places"]):
                of, start, stop = (places.values.field(n).to_numpy() for n in ("class", "start", "stop"))
                if len(hashes[starts[row]:starts[row + 1]]) < stop.max():
                    continue
                near = around(hashes[starts[row]:starts[row + 1]], start, stop, 0).astype(np.uint16)
                yield pa.record_batch([of, pa.array([n.tobytes() for n in near], pa.binary())], ["class", "around"])

    places = kept.groupBy("id").agg(F.collect_list(F.struct("class", "start", "stop")).alias("places"))
    return docs.join(places, "id").mapInArrow(read, "class long, around binary").dropDuplicates(["class"])


def repeated_words(text: pa.Array, cuts: pa.StructArray) -> tuple[list[tuple[int, int]], list[int]]:
    """The stretches of words that ``cuts`` take out of a text, with runs widened, and the documents
    that keep them. A document counts if it has a shingle's words more than those with smaller ids;
    fewer are words that agree by chance beside a repeat."""
    hashes, _, _ = word_hashes(text)
    keeper, start, stop = (cuts.field(n).to_numpy() for n in ("keeper", "start", "stop"))
    start, stop = np.minimum(start, len(hashes)), np.minimum(stop, len(hashes))
    known = cuts.field("around").is_valid().to_numpy(zero_copy_only=False)
    if known.any():
        theirs = np.frombuffer(b"".join(cuts.field("around").drop_null().to_pylist()), np.uint16).reshape(-1, 2, WINDOW)
        more = agreeing(around(hashes, start[known], stop[known], -1), theirs)
        start[known] -= more[:, 0]
        stop[known] += more[:, 1]
    gone, found_in = np.zeros(len(hashes) + 2, bool), []
    order = np.argsort(keeper, kind="stable")
    for of in np.split(order, np.flatnonzero(np.diff(keeper[order])) + 1):
        fresh = 0
        before = gone.copy()
        for a, b in zip(start[of].tolist(), stop[of].tolist(), strict=True):
            fresh += b - a - np.count_nonzero(gone[a + 1:b + 1])
            gone[a + 1:b + 1] = True
        if fresh >= SHINGLE_WORDS:
            found_in.append(int(keeper[of[0]]))
        else:
            gone = before
    edges = np.flatnonzero(np.diff(gone))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)), found_in


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Cut passages from every document that a document with a smaller id has as well.

    Returns ``docs`` with the text that is left, ``removed`` (the cut parts, as the first and last
    but one character of the given text) and ``found_in`` (the ids of the documents that keep
    them). Documents without repeats, null and empty texts and passages that repeat only within a
    document stay as they are. Rows that repeat an id are read as one document and cut alike; rows
    without an id are left alone. Columns of the two new names are replaced; an empty table gives
    no rows."""
    docs = docs.drop("removed", "found_in")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    cut_up = materialize(passages(texts), "passages")
    entries = cut_up.select(F.explode(F.coalesce("bands", F.array("print"))).alias("bucket"), "id", "start", "stop", "print")
    # Stored first, because Spark splits a hot bucket only in a join without an aggregate below it.
    shared = materialize(entries.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                         .where("low < high").select("bucket"), "shared_buckets")
    found = materialize(entries.join(shared, "bucket", "left_semi").withColumn("run", F.expr("bucket = print")),
                        "repeated_passages")
    alike = found.where("not run")
    named = (alike.drop("bucket").distinct().join(classes(texts, alike, threshold), "print", "left")
             .withColumn("class", F.coalesce("class", "print")).select("class", "id", "start", "stop", "run")
             .union(found.where("run").select("print", "id", "start", "stop", "run")))
    # A text that goes on repeating itself has many passages of one class.
    by_document = materialize(named.groupBy("class", "id", "run").agg(F.collect_list(F.struct("start", "stop")).alias("places"),
                                                                      F.min(F.struct("start", "stop")).alias("first")),
                              "repeats_by_document")
    keepers = materialize(by_document.groupBy("class", "run").agg(F.min(F.struct("id", "first")).alias("keeper"), F.max("id").alias("last"))
                          .where("keeper.id < last").select("class", "run", "keeper.*"), "keepers")
    edges = surroundings(texts, keepers.where("run").select("class", "id", "first.*"))
    keepers = materialize(keepers.select("class", F.col("id").alias("keeper")).join(edges, "class", "left"), "keepers")
    cuts = (by_document.join(keepers, "class").where("id > keeper")
            .select("id", F.transform("places", lambda p: F.struct("keeper", p.start.alias("start"), p.stop.alias("stop"), "around")).alias("cuts"))
            .groupBy("id").agg(F.flatten(F.collect_list("cuts")).alias("cuts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, given_text):
            texts, removed, found_in = part[given_text].to_pylist(), [[] for _ in range(part.num_rows)], [None] * part.num_rows
            for row in np.flatnonzero(part["cuts"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                text = texts[row]
                words = split_words(part[given_text].slice(row, 1))[0]
                places = list(word_places(text, words))
                spans, found_in[row] = repeated_words(part[given_text].slice(row, 1), part["cuts"][row].values)
                removed[row] = [{"start": places[a][0], "stop": places[b - 1][1]} for a, b in spans]
                kept, at = [], 0
                for span in removed[row]:
                    kept.append(text[at:span["start"]])
                    at = span["stop"]
                texts[row] = "".join([*kept, text[at:]]).strip()
            columns = dict(zip(names[:-2], part.columns[:-1], strict=True))
            columns[text_col] = pa.array(texts, pa.string())
            columns["removed"] = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
            columns["found_in"] = pa.array(found_in, pa.list_(pa.int64()))
            yield pa.record_batch([columns[n] for n in names], names)

    # The given columns are numbered during the join, so that their names can't clash with its own.
    names = [*docs.columns, "found_in", "removed"]
    given = [f"given_{i}" for i in range(len(docs.columns))]
    given_id, given_text = (given[docs.columns.index(c)] for c in (id_col, text_col))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    marked = docs.toDF(*given).join(cuts, F.col(given_id) == F.col("id"), "left").select(*given, "cuts")
    return marked.mapInArrow(cut, f"{kinds}, found_in array<long>, removed array<struct<start: int, stop: int>>")
