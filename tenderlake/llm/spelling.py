"""Groups of spelling variants, found through an index of grams of variable length.

A dictionary of the frequent grams decides how words are decomposed: at every letter starts the
shortest gram that isn't frequent, of two to four letters. One inserted, deleted or replaced letter
can only affect the grams that span its place. For each such place, the rarest gram among those
left unaffected goes into the index, with the part of the word that the edit leaves whole, so two
words one edit apart always meet in a list. Words that meet are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.shingles import mixed
from tenderlake.session import materialize

LETTERS = "a-z\u00C0-\u00FF"
SHORTEST = 7
FEWEST = 2
RATIO = 10
# Lengths of grams; a word must be two letters longer for every edit to leave one whole.
SHORT_GRAM, LONG_GRAM = 2, 4
# A gram is frequent if it has more than one in so many places; so there are at most as many of a length.
PLACES = 4096
NONE = np.int64(2 ** 62)


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """The words of ``shortest`` letters or more that occur ``fewest`` times or more, with A to Z
    in lower case, and their number ``n``."""
    low = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(low, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)


def letter_tables(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their places in ``words`` and a table of their letters."""
    texts = words.to_pylist()
    lengths = np.array([len(w) for w in texts], np.int64)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        letters = "".join([texts[r] for r in rows.tolist()]).encode("latin-1")
        yield rows, np.frombuffer(letters, np.uint8).reshape(-1, length).astype(np.int64)


def gram_codes(letters: np.ndarray, size: int) -> np.ndarray:
    """A number for the gram of ``size`` letters that starts at each letter; distinct for distinct grams."""
    codes = np.zeros((len(letters), letters.shape[1] - size + 1), np.int64)
    for i in range(size):
        codes = codes << 8 | letters[:, i:i + codes.shape[1]]
    return codes


def frequent_grams(words: DataFrame) -> dict[int, int]:
    """The grams that more than one in ``PLACES`` places of the words hold, and how many do: at
    most ``PLACES`` of each length, whatever the number of words."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in letter_tables(batch["word"]):
                for size in range(SHORT_GRAM, LONG_GRAM + 1):
                    grams, times = np.unique(gram_codes(letters, size), return_counts=True)
                    yield pa.record_batch([grams, times], ["gram", "times"])

    places = words.agg(F.sum(F.length("word") - 1)).first()[0] or 0
    counted = words.select("word").mapInArrow(tally, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    return {gram: times for gram, times in counted.where(F.col("times") * PLACES > places).collect()}


def index_keys(letters: np.ndarray, grams: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For words of one length, the lists of the index that each belongs to, one per place and kind
    of edit. ``grams`` are the frequent ones in order, ``times`` their numbers."""
    count, length = letters.shape

    def known(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
        found = grams[at] == codes
        return found, np.where(found, times[at], 0)

    # The rank of the gram that starts at a letter, by frequency and then by its letters, filed under
    # its start and its end. One that only the word's end keeps from growing counts as affected by
    # letters added there.
    starting = np.full((count, length + 2), NONE)
    ending = np.full((count, length + 1), NONE)
    settled = np.full(count, NONE)
    growing = np.ones((count, length - SHORT_GRAM + 1), bool)
    for size in range(SHORT_GRAM, LONG_GRAM + 1):
        codes = gram_codes(letters, size)
        growing = growing[:, :codes.shape[1]]
        frequent, number = known(codes)
        rank = np.minimum(number, 2 ** 29) << 32 | codes
        last = np.zeros_like(growing)
        last[:, -1] = True
        more = frequent & (size < LONG_GRAM)
        here = growing & (last | ~more)
        starting[:, :codes.shape[1]] = np.where(here, rank, starting[:, :codes.shape[1]])
        ending[:, size:] = np.where(here, np.minimum(rank, ending[:, size:]), ending[:, size:])
        settled = np.where(growing[:, -1] & ~more[:, -1], np.minimum(rank[:, -1], settled), settled)
        growing = growing & more

    # The least rank before and after every place, and where the gram that has it ends or starts.
    def running(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = np.minimum.accumulate(ranks, axis=1)
        new = np.concatenate([np.ones((count, 1), bool), least[:, 1:] < least[:, :-1]], axis=1)
        return least, np.maximum.accumulate(np.where(new, np.arange(ranks.shape[1]), 0), axis=1)

    before, end = running(ending)
    after, start = running(starting[:, ::-1])
    after, start = after[:, ::-1], starting.shape[1] - 1 - start[:, ::-1]
    inner = before[:, length - 1]
    closing = np.minimum(inner, settled)
    closing_end = np.where(settled < inner, length, end[:, length - 1])

    # Hashes of what stands before each end and from each start on.
    head, tail = np.zeros((count, length + 1), np.uint64), np.zeros((count, length + 3), np.uint64)
    plain = letters.astype(np.uint64)
    for i in range(length):
        head[:, i + 1] = mixed(head[:, i] * np.uint64(31) + plain[:, i] + np.uint64(1))
        tail[:, length - 1 - i] = mixed(tail[:, length - i] * np.uint64(37) + plain[:, length - 1 - i] + np.uint64(7))
    rows = np.arange(count)[:, None]

    def keys(left: np.ndarray, left_end: np.ndarray, right: np.ndarray, right_start: np.ndarray) -> np.ndarray:
        return np.where(left <= right, head[rows, left_end], ~tail[rows, right_start])

    replaced = keys(before[:, :length], end[:, :length], after[:, 1:length + 1], start[:, 1:length + 1])
    inserted = keys(before[:, :length], end[:, :length], after[:, :length], start[:, :length])
    appended = keys(closing[:, None], closing_end[:, None], np.full((count, 1), NONE), np.zeros((count, 1), np.int64))
    return np.concatenate([replaced, inserted, appended], axis=1).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """Every two of the ``words`` that one inserted, deleted or replaced letter sets apart: ``a``,
    ``b`` and their numbers ``n_a`` and ``n_b``, once."""
    frequent = sorted(frequent_grams(words).items()) or [(0, 0)]
    grams, times = np.array(frequent, np.int64).T

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in letter_tables(batch["word"]):
                keys = np.sort(index_keys(letters, grams, times), axis=1)
                new = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
                row = pa.array(np.repeat(rows, new.sum(axis=1)))
                yield pa.record_batch([pa.array(keys[new]), batch["word"].take(row), batch["n"].take(row),
                                       pa.array(np.full(len(row), letters.shape[1], np.int32))], ["list", "word", "n", "size"])

    lists = materialize(words.mapInArrow(file, "list long, word string, n long, size int"), "gram_lists")
    a, b = (lists.toDF("list", side, f"n_{side}", f"size_{side}") for side in "ab")
    near = "(size_a < size_b or size_a = size_b and a < b) and size_b - size_a <= 1 and levenshtein(a, b, 1) = 1"
    return a.join(b, "list").where(near).select("a", "b", "n_a", "n_b").distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST,
                      ratio: int = RATIO) -> DataFrame:
    """Find the words that are probably misspelt, and what they should be.

    Words are the runs of Latin letters of ``shortest`` letters or more that occur ``fewest``
    times or more, with A to Z in lower case. A word's ``form`` is the most frequent word that one
    inserted, deleted or replaced letter makes of it, if that occurs at least ``ratio`` times as
    often (ties: the first in code-point order), else null. ``root`` follows the forms to the last.
    Returns one row per word, with its number ``n``, the number of words one letter away
    (``n_near``) and that of the form (``form_n``).

    Null and empty texts have no words. Repeated rows count each time; other columns are ignored;
    an empty table gives no rows."""
    if shortest < LONG_GRAM + 3 or ratio < 2:
        raise ValueError(f"words need {LONG_GRAM + 3} letters or more and forms twice their number or more")
    words = materialize(word_counts(docs, text_col, shortest, fewest), "words")
    near = near_words(words)
    ends = near.select("a", "b", "n_a", "n_b").union(near.select("b", "a", "n_b", "n_a")).toDF("word", "other", "own_n", "other_n")
    best = ends.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")

    # Numbers grow by the ratio from form to form, which bounds the chain; each join doubles its reach.
    steps, most = 0, found.agg(F.max("form_n")).first()[0] or 0
    while fewest * ratio ** (steps + 1) <= most:
        steps += 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(0, steps - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
