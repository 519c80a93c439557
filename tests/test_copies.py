"""Delivery copies are removed without moving the rows that came once."""

import os
import re

import pytest
from pyspark.sql import DataFrame

from normcraft.operators.clean import dedupe_copies, drop_copies
from normcraft.plans import audits, calculators
from normcraft.sources.tables import read_table
from normcraft.streaming import ingest
from tests.fixtures import GOLDEN_ASSIGNMENTS, GOLDEN_NORMS, assignment, sheet, workbook, write_landed, write_tables
from tests.helpers import assert_same


def test_copies_are_dropped_however_many_there_are(spark, monkeypatch, sf_small):
    from normcraft.operators import joins

    rows = read_table(spark, sf_small, "assignments")
    columns = ("row_ord", "source_file", "task_id")
    expected = dedupe_copies(rows, columns).toPandas()
    assert_same(drop_copies(rows, columns).toPandas(), expected)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_same(drop_copies(rows, columns).toPandas(), expected)


def _tables(spark, scratch_dir):
    erased = assignment(20, "A1", "EQ9", "Nonlabor", "B1", "1", "7", None)  # no norm
    later = [dict(a, row_ord=a["row_ord"] + 100, source_file="F2.xlsx") for a in GOLDEN_ASSIGNMENTS]
    base = write_tables(spark, os.path.join(scratch_dir, "in"), [*GOLDEN_ASSIGNMENTS, erased, *later, *later[:3]], GOLDEN_NORMS)
    write_landed(spark, base, {"A.xlsx": (1, workbook(sheet(["task_id"], ["A1"])))})
    return base


def test_only_erased_rows_are_joined_to_get_their_units_back(spark, scratch_dir, monkeypatch):
    plans, write = {}, calculators.replace_table

    def watched(spark, df, table, purpose=""):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(spark, df, table, purpose=purpose)

    monkeypatch.setattr(calculators, "replace_table", watched)
    found = calculators.undo_erased_units(spark, _tables(spark, scratch_dir))
    assert {r.row_ord for r in found.filter("restored > 0").collect()} >= {20}
    assert plans["restored"].startswith("Union") and "Join" in plans["restored"]


def test_streamed_rows_come_from_where_they_are(spark, scratch_dir, monkeypatch):
    plans, write = [], ingest.write_runs

    def watched(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(ingest, "write_runs", watched)
    table = os.path.join(scratch_dir, "table")
    query = ingest.start_ingest(spark, os.path.join(_tables(spark, scratch_dir), "assignments.parquet"), table, os.path.join(scratch_dir, "chk"))
    query.processAllAvailable()
    query.stop()
    assert ingest.read_ingested(spark, table).count() == 19
    assert "_repeated" in plans[0]


def test_duplicate_keys_take_one_shuffle_to_as_many_tasks_as_needed(spark, scratch_dir, monkeypatch):
    tables = _tables(spark, scratch_dir)
    expected = sorted(audits.duplicate_assignment_keys(spark, tables).collect(), key=str)
    monkeypatch.setattr(audits, "KEYED_ROWS", 5)
    found = audits.duplicate_assignment_keys(spark, tables)
    (exchange,) = re.findall("Exchange hashpartitioning.*", found._jdf.queryExecution().executedPlan().toString())
    assert ", 5)" in exchange
    assert sorted(found.collect(), key=str) == expected
