"""Helpers for functions that run over Arrow batches on the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; working arrays are a small multiple of it, whatever the batch size.
SLICE_BYTES = 4 << 20

T = TypeVar("T")


def kept(name: str, key: object, make: Callable[[], T]) -> T:
    """What ``make`` gives, kept under ``name`` for later tasks of the same Python worker that ask
    with an equal ``key``. One object is kept for each name."""
    store = sys.modules.setdefault("tenderlake_kept", ModuleType("tenderlake_kept")).__dict__
    if name not in store or store[name][0] != key:
        store[name] = key, make()
    return store[name][1]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``rows`` rows with at most ``limit`` bytes of text (one row
    at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            stop = min(stop, start + rows) if rows else stop
            yield batch.slice(start, stop - start)
            start = stop


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per run of equal ``key`` in batches sorted by it. A run may span batches; only
    the run at hand is held."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for stop in cuts.tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, stop - start)])
            held, start = [], stop
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of one or more whole runs of equal ``key`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if last or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)] if last else held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
