"""Every job that has a reference SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import importlib

import pytest

from tenderlake.reference import reference_sql, reference_sql_names
from comparing import assert_same_rows

PLAN_MODULES = ["tenderlake.plans.notices", "tenderlake.plans.purchases", "tenderlake.plans.risk",
                "tenderlake.plans.regions", "tenderlake.plans.records",
                "tenderlake.plans.selectors", "tenderlake.streaming.po_totals"]


def job(name: str):
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def run(spark, name, tables_dir):
    if name == "po_totals_stream":
        import tempfile

        return job(name)(spark, tables_dir, state_dir=tempfile.mkdtemp(prefix="run-"))
    return job(name)(spark, tables_dir)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(run(spark, name, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(run(spark, name, odd_dir), odd_dir, reference_sql(name))
