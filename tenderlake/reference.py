"""Reference SQL statements shipped beside the jobs.

Some jobs have a reference statement (``<job>.sql`` in the job's package), written for DuckDB
over the same tables registered as views under their names. The tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ["tenderlake.plans", "tenderlake.streaming"]


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise LookupError(f"no reference SQL for {name}")


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL statement."""
    names = set()
    for package in PACKAGES:
        names |= {p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")}
    return sorted(names)
