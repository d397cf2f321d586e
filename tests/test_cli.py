"""The command line runs a job and stores its result."""

from __future__ import annotations

from tenderlake.cli import main, parse_value


def test_parse_value():
    assert parse_value("2021") == 2021 and parse_value('["a"]') == ["a"] and parse_value("2026_03") == "2026_03"


def test_runs_a_job(spark, sf0001, tmp_path):
    out = tmp_path / "awards"
    main(["notice_year_split", sf0001, "--result", str(out)])
    assert spark.read.parquet(str(out)).count() > 0
