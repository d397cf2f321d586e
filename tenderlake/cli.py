"""Command line: run one job over a folder of landed tables and store its result.

    python -m tenderlake JOB TABLES_DIR --result PATH [--format parquet] [--param name=value ...]

or, on a cluster, ``spark-submit --py-files tenderlake.zip tenderlake/cli.py JOB ...``. The
session comes from ``spark-submit`` (or a local one is built); ``spark.checkpoint.dir`` must
name a folder all executors share, since publishing jobs write below it by default.
"""

from __future__ import annotations

import argparse
import inspect
import json

from tenderlake.plans import notices, purchases, records, regions, releases, risk, selectors
from tenderlake.session import build_session
from tenderlake.streaming import po_totals

MODULES = [notices, records, purchases, selectors, releases, risk, regions, po_totals]


def available_jobs() -> dict:
    """Every public function of ``(spark, tables_dir, ...)`` that returns a DataFrame."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame",):
                jobs[name] = fn
    return jobs


def parse_value(text: str):
    """A parameter value: JSON when it parses (numbers, lists, true/false), else the text."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tenderlake", description="Run one tenderlake job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--result", required=True, help="where to store the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. --param year=2021 or --param max_releases=5000")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"tenderlake-{args.job}")
    result = jobs[args.job](spark, args.tables_dir, **{k: parse_value(v) for k, v in params.items()})
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.result)


if __name__ == "__main__":
    main()
