"""Distributed comparison of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows as multisets (columns matched by name)."""
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
