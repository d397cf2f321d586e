"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one vector:
the product of the first letter's vector permuted twice, the second's permuted once and the
third's. A text is the sum of its runs' vectors and a language's profile the sum of its texts'
vectors, each brought to unit length. A text gets the language whose profile has the largest
cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import text_slices

UNKNOWN = "und"
DIMENSIONS = 1024
# Texts a profile is learned from, about; chosen by a hash of their ids.
TRAINING_ROWS = 5_000
SLOTS = 128
# Profiles are summed as integers, so that they don't depend on the order of the rows.
UNIT = 1 << 20
# Texts handled at once, by bytes and by number: each takes a row of counts of all letter runs.
SLICE = 1 << 20, 500


def letter_slots() -> np.ndarray:
    """The slot of every code point: 0 for all but letters, an own one for each lower-case Latin
    letter, with or without accent, up to U+00FF; letters of other scripts share the rest."""
    slots = np.zeros(0x30000, np.int64)
    for code in range(len(slots)):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            slots[code] = low - 96 if low < 123 else low - 196 if 223 <= low <= 255 else 60 + low % (SLOTS - 60)
    return slots.astype(np.uint8)


def letter_vectors(dimensions: int) -> np.ndarray:
    """The vectors of all slots, for a run's first, second and third letter."""
    vectors = np.random.default_rng(7).integers(0, 2, (SLOTS, dimensions)).astype(np.float32) * 2 - 1
    return np.stack([np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors])


def text_vectors(texts: list[str], slots: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The unit vector of every text; zero for texts without a letter."""
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    slot = slots[np.minimum(codes, len(slots) - 1)].astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    middle = slot[1:-1] > 0
    run = (((slot[:-2] * SLOTS) + slot[1:-1]) * SLOTS + slot[2:])[middle]
    owner = owner[:len(middle)][middle]
    seen = np.bincount(run, minlength=SLOTS ** 3) > 0
    column = np.cumsum(seen) - 1
    runs = np.flatnonzero(seen)
    counts = np.bincount(owner * len(runs) + column[run], minlength=len(texts) * len(runs))
    bound = letters[0][runs // SLOTS ** 2] * letters[1][runs // SLOTS % SLOTS] * letters[2][runs % SLOTS]
    vectors = counts.reshape(len(texts), len(runs)).astype(np.float32) @ bound
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def profiles(labelled: DataFrame, dimensions: int = DIMENSIONS, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Learn one unit vector per language from ``id``, ``text`` and ``lang``. Languages with more
    than ``rows`` texts are learned from about that many. Null languages are left out."""
    labelled = labelled.where("lang is not null and text is not null")
    slots, letters = letter_slots(), letter_vectors(dimensions)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", *SLICE):
            whole = np.rint(text_vectors(part["text"].to_pylist(), slots, letters) * UNIT).astype(np.int64)
            langs = np.array(part["lang"].to_pylist(), object)
            names = sorted(set(langs))
            sums = [whole[langs == name].sum(axis=0) for name in names]
            yield pa.record_batch([names, pa.array(sums, pa.list_(pa.int64()))], ["lang", "vector"])

    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.element_at(shares, F.col("lang")) * 1_000_000)
    sums = (chosen.select("text", "lang").mapInArrow(bundle, "lang string, vector array<long>")
            .select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value")))
    out = {lang: np.zeros(dimensions, np.float32) for lang in sorted(sizes)}
    for lang, at, value in sums.collect():
        out[lang][at] = value / UNIT
    return {lang: v / np.linalg.norm(v) for lang, v in out.items() if v.any()}


def identify(docs: DataFrame, learned: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, from its text alone.

    The score is the cosine with the profile, 0 at least. Texts that are null or have no letter,
    and all texts if nothing was learned, get ``und`` and 0. Equal cosines go to the first name in
    alphabetical order. Columns of the two names are replaced; an empty table gives no rows."""
    docs = docs.drop("lang_pred", "score")
    names, slots = [*sorted(learned), UNKNOWN], letter_slots()
    table = np.stack([learned[n] for n in names[:-1]]) if learned else np.zeros((1, DIMENSIONS), np.float32)
    letters = letter_vectors(table.shape[1])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col, *SLICE):
            vectors = text_vectors(pc.fill_null(part[text_col], "").to_pylist(), slots, letters)
            cosines = vectors @ table.T
            best = np.where(vectors.any(axis=1) & bool(learned), cosines.argmax(axis=1), len(names) - 1)
            score = np.where(best < len(names) - 1, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.record_batch([*part.columns, pa.array([names[b] for b in best], pa.string()), pa.array(score)],
                                  [*part.schema.names, "lang_pred", "score"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(predict, f"{kinds}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1
