"""Plan checks on every job: no cartesian products or nested-loop joins, no row-at-a-time Python,
no single-partition exchange, and Python batches only in the shape simplification."""

from __future__ import annotations

import importlib
import inspect
import tempfile

import pytest

MODULES = ["tenderlake.plans.notices", "tenderlake.plans.purchases", "tenderlake.plans.selectors",
           "tenderlake.plans.releases", "tenderlake.plans.risk", "tenderlake.plans.regions", "tenderlake.plans.records",
           "tenderlake.streaming.po_totals"]
PYTHON_ALLOWED = {"geometry_simplify", "risk_tables_load"}


def jobs():
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if params[:2] == ["spark", "tables_dir"] and returns in ("DataFrame", "'DataFrame'"):
                found[attr] = fn
    return found


JOBS = jobs()


def test_every_family_has_jobs():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf0001, name):
    fn = JOBS[name]
    kwargs = {}
    params = inspect.signature(fn).parameters
    for key in ("out_dir", "state_dir"):
        if key in params:
            kwargs[key] = tempfile.mkdtemp(prefix="run-")
    df = fn(spark, sf0001, **kwargs)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SinglePartition"]:
        assert banned not in plan, f"{name}: {banned}"
    if name not in PYTHON_ALLOWED:
        for python_node in ["ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
            assert python_node not in plan, f"{name}: {python_node}"


def _scan_nodes(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, sf0001):
    from tenderlake.plans import risk

    plan = _scan_nodes(risk.indicator_period_slice(spark, sf0001))
    assert "PushedFilters: [IsNotNull(period), EqualTo(period,2026_03)]" in plan


def test_notice_column_jobs_read_only_their_columns(spark, sf0001):
    from tenderlake.plans import notices

    plan = _scan_nodes(notices.notice_ocids(spark, sf0001))
    schema = plan[plan.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "omschrijving_aanbesteding" not in schema and "platform_kenmerk" in schema
