"""Spelling variants, differences of sources and SimHash groups against brute force. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tenderlake.llm.divergence import source_divergence
from tenderlake.llm.simhash import DISTANCE, linked, simhash_groups
from tenderlake.llm.spelling import spelling_variants

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, word string, print string, n string"
PARTS = ["ba", "de", "ki", "lo", "mu", "na", "po", "ri", "st", "é", "ß", "ñu"]


def made(rows, spark):
    """Rows of (id, text, lang, source) with further columns whose names clash with those used inside."""
    return spark.createDataFrame([(*row, "x", None, "y") for row in rows], DOCS)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(texts) -> set:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(UPPER)) if len(w) >= 7)
    words = {w: n for w, n in counts.items() if n >= 2}
    near, forms = defaultdict(list), {}
    by_size = defaultdict(list)
    for word in words:
        by_size[len(word)].append(word)
    for a in words:
        for size in (len(a) - 1, len(a), len(a) + 1):
            near[a] += [b for b in by_size[size] if one_edit(a, b)]
        best = min(near[a], key=lambda b: (-words[b], b), default=None)
        forms[a] = best if best and words[best] >= 10 * words[a] else None
    out = set()
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, words[word], len(near[word]), words.get(forms[word])))
    return out


def test_spelling_variants_match_all_pairs(spark):
    rng, texts = random.Random(3), []
    for word in {"".join(rng.choices(PARTS, k=rng.randint(4, 7))) for _ in range(120)}:
        texts += [f"{word.upper() if n % 2 else word}; " * rng.choice([1, 2, 40, 300]) for n in range(2)]
        for _ in range(6):
            at, letter = rng.randrange(len(word) + 1), rng.choice("abkouéÉÿ")
            texts.append(f"{word[:at]}{rng.choice([letter, ''])}{word[at + rng.randint(0, 1):]} " * rng.choice([1, 2, 3, 30]))
    # Chains of forms, words that end in equal letters, a very long word, and texts without words.
    texts += ["abcdefgh " * 2000, "abcdefghi " * 200, "abcdefghij " * 20, "abcdefghijk " * 2, "aaaaaaa " * 3, "aaaaaaaa " * 40,
              "z" * 5000 + " " + "z" * 5000, "z" * 4999 + " " + "z" * 4999, "short words", "", None, "12 + 3"]
    got = spelling_variants(made([(i, t, "", "") for i, t in enumerate(texts)], spark))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected_variants(texts) and len(rows) == len(set(rows))
    assert spelling_variants(made([], spark)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(made([], spark), shortest=5)


def expected_divergence(rows, fewest=10) -> set:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= fewest]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        sources = {s: shares(counts[lang, s]) for la, s in groups if la == lang}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for source, p in sources.items():
            pairs = {s: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept) for s, q in sources.items() if s != source}
            marks = {t: (p[t] - whole[t]) ** 2 // (p[t] + whole[t]) for t in kept if counts[lang, source][t] and p[t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", marks, 10)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(ranked)}
    return out


def test_source_differences_match_plain_counting(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices(PARTS, k=2)) for _ in range(60)] + ["Ünder", "日本", "a b", "I'm", "x2y"]
    rows = [(i, " ".join(rng.choices(words[s % 5:], k=rng.randint(0, 40))), rng.choice(["aa", "bb"]), f"s{s}")
            for i, s in enumerate(rng.choices(range(7), k=300))]
    rows += [(i, "Same text for all of us, the same text.", "aa", f"s{i % 4}") for i in range(60)]
    rows += [(1, None, "aa", "silent"), (1, "", None, None), (2, "only here", "cc", None), (3, "  ", "cc", "é"), (None, "12", "cc", "z")]
    got = [tuple(r) for r in source_divergence(made(rows, spark)).collect()]
    assert set(got) == expected_divergence(rows) and len(got) == len(set(got))
    assert source_divergence(made([], spark)).count() == 0


def expected_print(text) -> int:
    words = [w for w in re.split("[\x20\x09-\x0D]+", (text or "").translate(UPPER)) if w]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_groups(rows) -> set:
    prints = [expected_print(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= DISTANCE:
                root[find(i)] = find(j)
    first = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            first[find(i)] = min(row[0], first.get(find(i), row[0]))
    return {(r[0], f"{p:016x}", first.get(find(i))) for i, (r, p) in enumerate(zip(rows, prints, strict=True))}


def test_fingerprint_groups_match_all_pairs(spark):
    rng, rows = random.Random(6), []
    for family in range(25):
        words = rng.choices([a + b for a in PARTS for b in PARTS], k=300)
        for _ in range(8):
            changed = list(words)
            for place in rng.sample(range(300), rng.randint(0, 6)):
                changed[place] = "edited"
            rows.append((1000 - len(rows), " ".join(changed), "", str(family)))
    rows += [(1, None, "", ""), (2, " \t\n", "", ""), (3, "Two words", "", ""), (4, "two words", "", ""), (5, "two\x0bWORDS", "", ""),
             (6, "word " * 100_000, "", ""), (6, "word " * 9, "", ""), (None, "no id", "", ""), (None, rows[0][1], "", "")]
    got = [tuple(r) for r in simhash_groups(made(rows, spark)).collect()]
    assert set(got) == expected_groups(rows) and len(got) == len(rows)
    assert simhash_groups(made([], spark)).count() == 0


def test_links_in_crowded_buckets_match_all_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2 ** 63, 12, dtype=np.uint64)
    prints = np.unique(np.concatenate([b ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (60, 3), dtype=np.uint64), axis=1) for b in base]))
    cells = np.sort(rng.integers(0, 3, len(prints)))
    root = linked(cells, prints)

    def top(x, of):
        while of[x] != x:
            x = of[x]
        return x

    want = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if cells[i] == cells[j] and int(prints[i] ^ prints[j]).bit_count() <= DISTANCE:
                a, b = top(i, want), top(j, want)
                want[max(a, b)] = min(a, b)
    assert [top(i, root) for i in range(len(prints))] == [top(i, want) for i in range(len(prints))]
