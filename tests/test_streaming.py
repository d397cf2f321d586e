"""The streaming totals reach the batch totals, across batches and a restart."""

from __future__ import annotations

import os
import tempfile

from tenderlake.plans.purchases import document_totals
from tenderlake.sources.tables import read_table
from tenderlake.streaming.po_totals import run_totals_stream


def test_stream_with_restart_equals_batch(spark, sf001):
    lines = read_table(spark, sf001, "po_lines")
    source = tempfile.mkdtemp(prefix="run-")
    state = tempfile.mkdtemp(prefix="run-")
    parts = lines.randomSplit([1.0] * 5, seed=7)
    # The first three files arrive, the stream stops, then the last two arrive (late lines of
    # documents already seen among them).
    for i, part in enumerate(parts[:3]):
        part.write.mode("overwrite").parquet(os.path.join(source, f"tmp{i}"))
        for f in os.listdir(os.path.join(source, f"tmp{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(source, f"tmp{i}", f), os.path.join(source, f"lines_{i}_{f}"))
    run_totals_stream(spark, source, "lines_*.parquet", state, compact_every=2).count()
    for i, part in enumerate(parts[3:], start=3):
        part.write.mode("overwrite").parquet(os.path.join(source, f"tmp{i}"))
        for f in os.listdir(os.path.join(source, f"tmp{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(source, f"tmp{i}", f), os.path.join(source, f"lines_{i}_{f}"))
    got = run_totals_stream(spark, source, "lines_*.parquet", state, compact_every=2)
    want = document_totals(lines)
    # The first run's three batches were folded into a snapshot; the last two were read beside it.
    assert any(p.startswith("upto=") for p in os.listdir(os.path.join(state, "snapshots")))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    again = run_totals_stream(spark, source, "lines_*.parquet", state)
    assert again.exceptAll(want).isEmpty() and want.exceptAll(again).isEmpty()


def test_a_table_written_anew_is_not_added_to_the_old_totals(spark, tmp_path):
    from tenderlake.streaming.po_totals import po_totals_stream

    schema = "purchasing_document string, created_on date, delivery_date date, gross_order_value decimal(18,2)"
    table, state = f"{tmp_path}/po_lines.parquet", f"{tmp_path}/state"

    def totals():
        return {r.purchasing_document: r.full_orders_amount for r in po_totals_stream(spark, str(tmp_path), state).collect()}

    spark.createDataFrame([], schema).write.parquet(table)
    assert totals() == {}
    lines = spark.createDataFrame([("a", None, None, 5), ("b", None, None, 7)], schema.replace("decimal(18,2)", "long")).selectExpr(
        "purchasing_document", "created_on", "delivery_date", "cast(gross_order_value as decimal(18,2)) gross_order_value")
    for _ in range(2):
        lines.write.mode("overwrite").parquet(table)
        assert totals() == {"a": 5, "b": 7}
    lines.where("purchasing_document = 'a'").write.mode("append").parquet(table)
    assert totals() == {"a": 10, "b": 7} and totals() == {"a": 10, "b": 7}
