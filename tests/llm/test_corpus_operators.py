"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlake.operators.components import components
from tenderlake.llm.exact_dedup import exact_copies, merged
from tenderlake.llm.exact_search import top_k
from tenderlake.llm.jaccard_join import jaccard_links
from tenderlake.llm.language_id import identify, profiles
from tenderlake.llm.packing import best_two_fit, byte_encoding, packed
from tenderlake.llm.passages import without_repeats
from tenderlake.llm.sharding import assigned, balanced_shards, differenced
from tenderlake.llm.subwords import encoded
from tenderlake.llm.token_counts import token_counts
from tenderlake.llm.warc import EMPTY_FRAME, parsed, read_archives, record, unpacked, write_archives

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "na", "po", "ri", "su", "ta") for b in ("n", "r", "st", "lm", "x")]
DOCS = "doc_id long, text string, id string"
# Repeated ids, nulls, white space of many kinds, special strings and a column with a clashing name.
ODD = [(1, None, "a"), (2, "", "b"), (3, "  \n\t ", "c"), (4, "One two\x0bthree\x0cfour\xa0five", "d"), (4, "One two", "e"),
       (5, "x<|endoftext|>y <|startoftext|>", None), (6, "É日本😀 don't 12", "f"), (7, "word " * 5000, "g"), (8, "word " * 5000, "g"),
       (9, "a \n\n b\x1c!", "h"), (None, "no id", "i")]


def prose(seed: int, words: int) -> str:
    """Made-up sentences of six to fourteen words."""
    rng, out = random.Random(seed), []
    while len(out) < words:
        sentence = rng.choices(WORDS, k=rng.randint(6, 14))
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out)


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_match_the_library(odd, empty):
    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    got = sorted(map(tuple, token_counts(odd, file).fillna(-1).collect()))
    want = sorted((-1 if i is None else i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 2048)
                  for i, t, _ in ODD)
    assert got == want
    assert token_counts(empty, file).count() == 0


def test_packed_pieces_hold_the_library_ids_without_gaps(odd, empty):
    file = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = packed(odd, file, limit=64).collect()
    whole = {}
    for row in sorted(rows, key=lambda r: (r.doc_id or -1, r.piece)):
        if row.doc_id not in (4, None):
            assert row.start == len(whole.get(row.doc_id, b"")) // 4
            whole[row.doc_id] = whole.get(row.doc_id, b"") + row.ids
    for i, text, _ in ODD:
        if i not in (4, None):
            ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
            assert np.frombuffer(whole[i], "<u4").tolist() == ids
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    sums = sorted((r.doc_id or -1, r.piece, r.ids_crc32) for r in packed(odd, file, limit=64, checksum=True).collect())
    assert sums == sorted((r.doc_id or -1, r.piece, zlib.crc32(r.ids)) for r in rows)
    assert packed(empty, file).count() == 0


def test_byte_encoding_gives_the_library_ids():
    file, rng = tokenizer("byte_bpe_50k.json"), random.Random(12)
    library, letters = Tokenizer.from_file(file), "aB é日\x85\xa0\u2003\r\n\t'’ſK12½_-.🙂\u0301\x00"
    with open(file, encoding="utf-8") as described:
        encoding = byte_encoding(described.read())
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)] + [t or "" for _, t, _ in ODD] + ["a" * 20_000, " " * 5000]
    assert [encoding.encode(t, allowed_special="all") for t in texts] == [c.ids for c in library.encode_batch(texts, add_special_tokens=False)]


def test_two_pieces_replace_the_smallest_when_they_fill_better():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2  # 6 + 3 leaves 1; 6 + 2 + 2 leaves nothing
    assert next(best_two_fit(counts)) == (1, [(6, 1), (2, 2)])


def test_exact_copies_match_grouping(odd, empty, spark):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = [(i, t, None) for i, t in enumerate(["Hot"] * 50 + ["hOT"] * 10 + ["É", "é", None, "", *map(str, range(40))])]
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(hashlib.sha256((text or "").translate(upper).encode()).hexdigest(), []).append(i)
    want = {(i, max(g), len(g), i == max(g), key) for key, g in groups.items() for i in g}
    for counters in (2, 1000):
        assert set(map(tuple, exact_copies(spark.createDataFrame(rows, DOCS), counters=counters).collect())) == want
    kept = exact_copies(odd).where("kept")
    assert kept.count() == kept.select("text_sha256").distinct().count()
    assert exact_copies(empty).count() == 0


def test_summaries_keep_every_frequent_value():
    rng, summary, counts = random.Random(5), {}, {}
    for _ in range(200):
        part = {}
        for value in rng.choices("abcdefghij", weights=[40, 20, *[5] * 8], k=50):
            part[value], counts[value] = part.get(value, 0) + 1, counts.get(value, 0) + 1
        summary = merged(summary, part, 4)
        assert len(summary) <= 4
    assert {v for v, n in counts.items() if n > 200 * 50 / 5} <= summary.keys()


def test_subword_ids_match_the_library_and_decode(odd):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    got = encoded(odd, file).collect()
    assert all(row.restored for row in got)
    assert sorted(map(tuple, (r.ids for r in got))) == sorted(tuple(library.encode(t or "")) for _, t, _ in ODD)


def test_long_words_stream_with_the_library_ids(spark):
    from sentencepiece import SentencePieceProcessor

    file, rng = tokenizer("piece_bpe_32k.model"), random.Random(2)
    texts = ["".join(rng.choices("theranoising ", k=n)) for n in (10, 100, 3000)] + ["".join(rng.choices("therain", k=5000)), " " * 99]
    library = SentencePieceProcessor(model_file=file)
    got = encoded(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS), file).collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode(t) for i, t in enumerate(texts)}


def test_languages_of_held_out_texts(spark, odd, empty):
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "ough", "and"], "bb": ["keit", "ung", "sch", "der"], "cc": ["ción", "que", "los", "ñar"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30)), lang)
            for i, lang in enumerate(list(parts) * 40)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    learned = profiles(docs.where("id < 60"))
    assert identify(docs.where("id >= 60"), learned).where("lang_pred <> lang").count() == 0
    found = {r.id: r for r in identify(odd, learned).collect()}
    assert found["a"].lang_pred == found["c"].lang_pred == "und" and found["a"].score == 0
    assert identify(empty, profiles(docs.limit(0))).count() == 0
    assert {r.lang_pred for r in identify(odd, {}).collect()} == {"und"}


def test_archives_round_trip_with_revisits(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = spark.createDataFrame([(3, "http://a/ b\r\n", long), (1, None, long), (2, "http://c", "short"), (4, "http://d", "short"),
                                   (5, "http://e", None), (6, "http://f", long)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/archives")
    got = {r.record_id: r for r in read_archives(spark, f"{tmp_path}/archives").collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes, r.problem) for i, r in got.items()} == {
        1: ("response", None, 360, None), 3: ("revisit", 1, 360, None), 6: ("revisit", 1, 360, None),
        2: ("response", None, 5, None), 4: ("response", None, 5, None), 5: ("response", None, 0, None)}
    assert bytes(got[1].payload).decode() == long
    repeated = spark.createDataFrame([(5, "a", long), (5, "b", "once" * 50), (5, "c", long), (4, "d", long)], pages.schema)
    write_archives(repeated, f"{tmp_path}/repeated")
    got = read_archives(spark, f"{tmp_path}/repeated").collect()
    assert sorted((r.target_uri, r.record_type, r.refers_to) for r in got) == [("a", "revisit", 4), ("b", "response", None), ("c", "revisit", 4), ("d", "response", None)]
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_damaged_records_are_reported():
    good = record(1, "http://a", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert "problem" not in parsed(good)
    assert "Content-Length" in parsed(good[:-6])["problem"]
    assert "digest" in parsed(good.replace(b"payload\r\n", b"PAYLOAD\r\n"))["problem"]
    assert parsed(b"nothing")["problem"] == "no WARC header"
    frames = zstandard.ZstdCompressor().compress(good) + EMPTY_FRAME.encode("ascii")
    assert list(unpacked(memoryview(frames * 2))) == [good, good]
    with pytest.raises(zstandard.ZstdError):
        list(unpacked(memoryview(frames[:50])))


def test_shards_are_even_and_keep_copies_together(spark, odd, empty):
    rows = [(i, prose(i % 150, 20 + i % 150 % 90), None) for i in range(400)]
    got = balanced_shards(spark.createDataFrame(rows, DOCS), 4).collect()
    shards = {s: [r for r in got if r.shard == s] for s in range(4)}
    sizes = [sum(r.size for r in v) for v in shards.values()]
    assert max(sizes) - min(sizes) < 100 and len(got) == 400
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in shards.values())
    assert len({(r.doc_id % 150, r.shard) for r in got}) == 150
    assert balanced_shards(odd, 3).count() == len(ODD)
    assert balanced_shards(empty).count() == 0


def test_many_buckets_even_out_large_groups(spark):
    sizes = {f"{i}": 50_000 if i == 0 else 3_000 if i < 5 else 50 + i % 97 for i in range(3000)}
    got = assigned(spark.createDataFrame(list(sizes.items()), "digest string, bytes long"), 4, 200).collect()
    assert {r.digest: r.bytes for r in got} == sizes and len(got) == len(sizes)
    loads = [sum(r.bytes for r in got if r.shard == s) for s in range(4)]
    # The shards differ by less than one ordinary group.
    assert max(loads) - min(loads) < 147


def test_differencing_gives_each_row_all_shards():
    partials = np.random.default_rng(0).integers(0, 1000, (50, 5))
    ends = differenced(partials)
    assert all(sorted(row) == list(range(5)) for row in ends.tolist())


def test_components_match_a_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1100)] + [(7, None)]
    root = {}
    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        if b is not None:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(x) for x in root if find(x) != x}


def test_similar_documents_match_all_pairs(spark, odd, empty):
    texts = []
    for family in range(12):
        words = prose(family, 150).split()
        for copy in range(6):
            changed = list(words)
            for place in random.Random(copy).sample(range(150), copy):
                changed[place] = "edited"
            texts.append(" ".join(changed))
    texts += [texts[0].upper(), "two words", "Two  words", "", None]
    shingles = []
    for text in texts:
        w = (text or "").lower().split()
        shingles.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    close = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(shingles)] for i, a in enumerate(shingles)]
    got = {r.doc_id: r for r in jaccard_links(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)).collect()}
    assert {i: r.links for i, r in got.items()} == {i: sum(row) for i, row in enumerate(close)}
    assert all(got[i].class_id == got[j].class_id for i, row in enumerate(close) for j, near in enumerate(row) if near)
    assert jaccard_links(odd).count() == len(ODD)
    assert jaccard_links(empty).count() == 0


def test_shared_passages_are_cut_from_all_but_one(spark, odd, empty):
    shared = prose(900, 70)
    rows = [(i, f"{prose(i, 60)} {shared} {prose(100 + i, 40)}" if i % 3 == 0 else prose(i, 120), "") for i in range(30)]
    got = {r.doc_id: r for r in without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    middle = " ".join(shared.split()[15:45])
    for i, text, _ in rows:
        assert (middle in got[i].text) == (i == 0)
        if i % 3 or i == 0:
            assert got[i].text == text and not got[i].removed
        else:
            assert got[i].found_in == [0] and got[i].text.startswith(" ".join(text.split()[:50]))
    clashing = spark.createDataFrame(rows, "doc_id long, text string, cuts string").withColumn("cut_id", F.lit(1))
    assert {r.doc_id: r.text for r in without_repeats(clashing).collect()} == {i: r.text for i, r in got.items()}
    assert without_repeats(odd).count() == len(ODD)
    assert without_repeats(empty).count() == 0


def test_copies_are_cut_whole_wherever_they_begin(spark):
    rows, kept = [], {}
    for case in range(40):
        plain = (lambda t: t.replace(".", "").lower()) if case % 2 else str
        copy = " ".join(plain(prose(2000 + case, 70)).split()[3:54])
        for side in (0, 1):
            before, after = (plain(prose(3000 + 4 * case + 2 * side + n, 40 + 7 * side)) for n in (0, 1))
            rows.append((2 * case + side, f"{before} before{side} {copy} after{side} {after}", ""))
            kept[2 * case + side] = f"{before} before{side}  after{side} {after}" if side else rows[-1][1]
    assert {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, DOCS)).collect()} == kept


def test_paragraphs_at_the_threshold_are_not_missed(spark):
    rows = []
    for case in range(150):
        words = prose(5000 + case, 100).split()[:100]
        edited = [*words[:30], "edited", *words[31:70], "edited", *words[71:]]
        rows += [(2 * case, " ".join(words), ""), (2 * case + 1, f"first{case}\n{' '.join(edited)}\nlast{case}", "")]
    got = {r.doc_id: r.text.split() for r in without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[2 * case + 1] == [f"first{case}", f"last{case}"] for case in range(150))


def test_edited_paragraphs_match_all_pairs(spark):
    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    rows, similar = [], {}
    for case in range(24):
        words = prose(7000 + case, 100).lower().split()[:100]
        edited = [f"edited{i}" if i % 16 == 8 and i // 16 < case % 3 or case % 4 == 3 and i % 16 == 8 else w for i, w in enumerate(words)]
        a, b = shingles(words), shingles(edited)
        similar[case] = len(a & b) >= 0.8 * len(a | b)
        # Odd cases are wrapped into short lines between blank ones.
        text = "\n".join(" ".join(edited[i:i + 12]) for i in range(0, 100, 12)) if case % 2 else " ".join(edited)
        rows += [(2 * case, " ".join(words), ""), (2 * case + 1, f"first{case}\n\n{text}\n\nlast{case}", "")]
    assert set(similar.values()) == {True, False}
    got = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    for case, near in similar.items():
        assert got[2 * case] == rows[2 * case][1]
        assert got[2 * case + 1].split() == [f"first{case}", f"last{case}"] if near else got[2 * case + 1] == rows[2 * case + 1][1]


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)], "x") for i in range(60)]
    rows += [(60, None, ""), (61, [1.0, None], ""), (62, [float("nan")], ""), (63, [1.0, float("inf")], ""), (64, [0.5], ""), (65, [], "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in [i for i in whole if i % 5 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert set(map(tuple, top_k(df.where("vec_id % 5 = 0"), df).collect())) == want
    assert top_k(df.limit(0), df).count() == 0
    assert top_k(df.where(F.col("vec_id") == 0), df.where("vec_id < 3")).count() == 2
