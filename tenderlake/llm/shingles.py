"""Word shingles, their MinHash signatures and exact Jaccard comparison.

Words are the lower-cased text cut at white space. A shingle is five consecutive words, held as
a 64-bit hash; a text of fewer words is one shingle, a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of a multiply-shift hash)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: pa.Array, pattern: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word of every text, where each text's words start (one more entry than
    texts), and which words match ``pattern``."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    starts = words.offsets.to_numpy().astype(np.int64)
    coded = words.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
    codes = coded.indices.to_numpy()
    table = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    matching = pc.match_substring_regex(coded.dictionary, pattern).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    starts = starts - starts[0]
    if not filled.all():
        # Splitting leaves an empty word at either end of a text with outer white space.
        real = filled[codes]
        codes, starts = codes[real], np.concatenate([[0], np.cumsum(real)])[starts]
    return table[codes], starts, matching[codes]


def rolled(hashes: np.ndarray) -> np.ndarray:
    """The hash of each run of ``SHINGLE_WORDS`` words."""
    count = max(0, len(hashes) - SHINGLE_WORDS + 1)
    out = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        out = out * _MULTIPLIER + hashes[i:i + count]
    return mixed(out)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of every text."""
    hashes, starts, _ = word_hashes(texts)
    shingles = rolled(hashes)
    out = []
    for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if stop - start >= SHINGLE_WORDS:
            out.append(np.unique(shingles[start:stop - SHINGLE_WORDS + 1]))
        elif stop > start:
            short = np.array([stop - start], np.uint64)
            for i in range(start, stop):
                short = short * _MULTIPLIER + hashes[i:i + 1]
            out.append(mixed(short))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def minhash_draws(size: int) -> np.ndarray:
    """The multipliers and offsets of ``size`` hash functions, the same in every process."""
    return np.random.default_rng(20_011).integers(1, 2 ** 63, (2, size), dtype=np.uint64) | np.uint64(1)


def minhash_with(shingles: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set under the functions of :func:`minhash_draws`."""
    best = None
    for start in range(0, len(shingles), 512):
        part = shingles[None, start:start + 512] * draws[0][:, None]
        part += draws[1][:, None]
        low = part.min(axis=1)
        best = low if best is None else np.minimum(best, low)
    return (best >> np.uint64(32)).astype(np.uint32)


def similar_pairs(sets: list[np.ndarray], threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of the sets whose exact Jaccard similarity reaches ``threshold``.

    Intersections are counted through the shingles that more than one set holds, a few thousand
    at a time, so memory is the number of sets times that plus its square."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [first, first + width])
        used = np.zeros((len(sets), min(width, int(column[high - 1]) - first + 1)), np.float32)
        used[owner[low:high], column[low:high] - first] = 1
        common += used @ used.T
    union = sizes[:, None] + sizes[None, :] - common.astype(np.float64)
    close = common / np.maximum(union, 1) >= threshold
    return np.nonzero(np.triu(close, 1))


def forest(count: int, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Edges (member, smallest member) that join what the given links join, at most one a member."""
    root = list(range(count))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
    return [(x, find(x)) for x in range(count) if find(x) != x]
