"""Audit of how far the sources of a language differ in their choice of words.

Equal texts of a language are collapsed into one, with the number of copies that each source has.
Every text is then split into terms once, and its counts are added with these numbers as weights.
Sources are compared pair by pair over the terms that both have; what a term adds that only one of
them has depends on nothing but its count there, so it is added per distinct count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm.batches import text_slices
from tenderlake.session import materialize

# A language keeps the terms that so many of its documents hold.
FEWEST_DOCS = 10
# Ranks of the terms that mark a source.
TERMS = 10
# Shares are whole parts of this.
PARTS = 1_000_000_000
SLICE_BYTES = 16 << 20
# What becomes of every byte: A to Z in lower case, other ASCII but a to z a space, the rest as it is.
FOLDED = bytes(b + 32 if 64 < b < 91 else b if b > 127 or 96 < b < 123 else 32 for b in range(256))


def unique_texts(docs: DataFrame) -> DataFrame:
    """One row per ``lang`` and text, with ``places``: the sources that have it and their
    ``copies``. Copies are counted before the shuffle, so a frequent text is no hot key."""
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    places = (docs.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("places")))
    return docs.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(places, ["lang", "digest"]).drop("digest")


def terms_of(texts: pa.Array) -> pa.ListArray:
    """The terms of every text. Empty ones stand where a text begins or ends with a separator."""
    whole = pa.concat_arrays([texts])
    data = whole.buffers()[2]
    folded = pa.py_buffer((data.to_pybytes() if data else b"").translate(FOLDED))
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(whole), whole.buffers()[1], folded, offset=whole.offset))


def summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in order and, for each, the exact sums of the integer ``values``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return [keys[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values)]


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the ``docs`` that hold it, to be
    added up."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            split = terms_of(part["text"])
            starts = split.offsets.to_numpy().astype(np.int64)
            coded = split.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
            terms, size = coded.dictionary, max(len(coded.dictionary), 1)
            doc = np.repeat(np.arange(part.num_rows), np.diff(starts))
            held, times = np.unique(doc * size + coded.indices.to_numpy(), return_counts=True)
            doc, term = np.divmod(held, size)
            # A text's terms are repeated for each source that has it.
            places = part["places"]
            first = places.offsets.to_numpy().astype(np.int64)
            number = np.diff(first)[doc]
            entry = np.repeat(np.arange(len(doc)), number)
            place = first[doc][entry] - first[0] + np.arange(len(entry)) - np.repeat(np.cumsum(number) - number, number)
            flat = places.flatten()
            source, lang = flat.field("source").dictionary_encode(), part["lang"].dictionary_encode()
            copies = flat.field("copies").to_numpy()[place]
            group = lang.indices.to_numpy()[doc[entry]] * len(source.dictionary) + source.indices.to_numpy()[place]
            keys, n, docs = summed(group * size + term[entry], times[entry] * copies, copies)
            group, term = np.divmod(keys, size)
            columns = [lang.dictionary.take(group // len(source.dictionary)), source.dictionary.take(group % len(source.dictionary)),
                       terms.take(term), n, docs]
            found = pa.record_batch([pa.array(c) for c in columns], ["lang", "source", "term", "n", "docs"])
            yield found.filter(pc.not_equal(found["term"], ""))

    return texts.mapInArrow(split, "lang string, source string, term string, n long, docs long")


def share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all occurrences, in ``PARTS``: exact at any size."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20,0)) * {PARTS}) div cast({total} + 2 * {terms} as decimal(20,0))")


def gap(p: str, q: str) -> str:
    """What a term adds to the distance of two sources."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def shared_gaps(kept: DataFrame) -> DataFrame:
    """For every two sources, how much the terms that both have differ from what
    the terms of either alone would add."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def between(p: np.ndarray, q: np.ndarray) -> np.ndarray:
            return (p - q) ** 2 // (p + q)

        for batch in batches:
            lists = batch["sources"]
            flat, owner = lists.flatten(), np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            source, lang = flat.field("source").dictionary_encode(), batch["lang"].dictionary_encode()
            code, size = source.indices.to_numpy().astype(np.int64), len(source.dictionary)
            p, none = flat.field("p").to_numpy(), flat.field("none").to_numpy()
            tongue = lang.indices.to_numpy().astype(np.int64)[owner]
            for step in count(1):
                a = np.flatnonzero(owner[step:] == owner[:-step]) if step < len(owner) else []
                if not len(a):
                    break
                b = a + step
                value = between(p[a], p[b]) - between(p[a], none[b]) - between(none[a], p[b]) + between(none[a], none[b])
                keys, value = summed((tongue[a] * size + code[a]) * size + code[b], value)
                yield pa.record_batch([lang.dictionary.take(pa.array(keys // size ** 2)), source.dictionary.take(pa.array(keys // size % size)),
                                       source.dictionary.take(pa.array(keys % size)), pa.array(value)], ["lang", "source", "item", "value"])

    by_term = (kept.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("sources"))
               .where("size(sources) > 1").select("lang", "sources"))
    return by_term.mapInArrow(compare, "lang string, source string, item string, value long")


def both_ways(gaps: DataFrame) -> DataFrame:
    return gaps.unionByName(gaps.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      fewest_docs: int = FEWEST_DOCS, terms: int = TERMS) -> DataFrame:
    """Rank, for every source of a language, the other sources by their distance to it and the
    terms that mark it.

    Terms are runs of letters and characters beyond ASCII, with A to Z in lower case; a language
    keeps those in at least ``fewest_docs`` of its documents. A term's share p of a source is
    smoothed by two occurrences, and two shares p and q are (p - q)^2 / (p + q) apart, in whole
    billionths. Returns ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item`` (the other
    source, or one of the first ``terms`` terms that the source uses more than its language does),
    ``value`` and ``rank`` (from 1; equal values by item).

    Null texts, languages and sources are empty ones. Sources without terms are compared like any
    other; where a language keeps no term, all distances are 0. Repeated rows count each time;
    other columns are ignored; an empty table gives no rows."""
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    of_term = Window.partitionBy("lang", "term")
    counted = (term_counts(unique_texts(docs)).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
               .select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n"),
                       (F.col("source") == F.min("source").over(of_term)).alias("leads")))
    kept = materialize(counted.where(F.col("docs") >= fewest_docs).drop("docs"), "kept_terms")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("leads").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "lang_total", "terms"])
              .withColumn("none", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(1)))
    groups = materialize(groups, "sources")

    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))
    marking = (shares.withColumn("q", share("lang_n", "lang_total", "terms")).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(gap("p", "q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = marking.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= terms)

    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    apart = groups.join(others, "lang").where("source <> item")
    neither = apart.select("lang", "source", "item", F.expr(f"terms * {gap('none', 'other_none')}").alias("value"))
    alike = shares.groupBy("lang", "source", "p", "none").agg(F.count(F.lit(1)).alias("terms"))
    alone = (alike.join(others, "lang").where("source <> item")
             .groupBy("lang", "source", "item")
             .agg(F.sum(F.expr(f"terms * ({gap('p', 'other_none')} - {gap('none', 'other_none')})")).alias("value")))
    pairs = (neither.unionByName(both_ways(alone)).unionByName(both_ways(shared_gaps(shares)))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))
    return pairs.unionByName(marking)
