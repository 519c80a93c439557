"""Streams over a landing folder filled by the test with made-up deliveries."""

import datetime as dt
import os

from normcraft.sources.tables import ASSIGNMENTS_SCHEMA
from normcraft.streaming import ingest
from tests.fixtures import DAY, GOLDEN_ASSIGNMENTS, assignment


def _deliver(spark, landing, name, rows):
    full = [tuple(r.get(f.name) for f in ASSIGNMENTS_SCHEMA.fields) for r in rows]
    spark.createDataFrame(full, ASSIGNMENTS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))


def test_ingest_survives_restart_replays_and_late_copies(spark, scratch_dir):
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    chk, results = os.path.join(scratch_dir, "chk"), os.path.join(scratch_dir, "results")
    _deliver(spark, landing, "d0", GOLDEN_ASSIGNMENTS[:5])
    q = ingest.start_ingest(spark, os.path.join(landing, "*"), table, chk)
    q.processAllAvailable()
    totals = ingest.start_material_totals(spark, table, results, os.path.join(scratch_dir, "chk-totals"))
    totals.processAllAvailable()
    q.stop()
    totals.stop()
    # After the restart: the rest of the rows, the first delivery again, and a copy arriving late.
    late = dict(GOLDEN_ASSIGNMENTS[0], loaded_at=DAY + dt.timedelta(days=30))
    _deliver(spark, landing, "d1", GOLDEN_ASSIGNMENTS[5:])
    _deliver(spark, landing, "d2", GOLDEN_ASSIGNMENTS[:5])
    _deliver(spark, landing, "d3", [late, late])
    q = ingest.start_ingest(spark, os.path.join(landing, "*"), table, chk)
    q.processAllAvailable()
    totals = ingest.start_material_totals(spark, table, results, os.path.join(scratch_dir, "chk-totals"))
    totals.processAllAvailable()
    q.stop()
    totals.stop()
    stored = spark.read.parquet(table)
    assert sorted(r.row_ord for r in stored.collect()) == list(range(1, 10))
    assert {r.task_id for r in stored.collect()} == {"A1", "A2", "A3", "A4"}
    cur = {(r.task_id, r.boq_item): r for r in ingest.current_material_totals(spark, results).collect()}
    assert (cur["A1", "B1"].mat_budgeted, cur["A1", "B1"].mat_actual, cur["A1", "B1"].rows) == (150, 40, 2)
    assert cur["A3", "B3"].mat_budgeted == 0
    assert spark.read.parquet(results).count() == len(cur)  # replaced, not added to
    assert not any(files for folder, _, files in os.walk(os.path.join(scratch_dir, "chk-totals", "state")))


def test_rows_of_many_exports_are_joined(spark, monkeypatch):
    stored = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "source_file string, row_ord long")
    batch = spark.createDataFrame([("A",), ("C",), ("A",)], "source_file string")
    for listed in (1, 2):
        monkeypatch.setattr(ingest, "LISTED_EXPORTS", listed)
        assert sorted(r.row_ord for r in ingest.of_same_exports(stored, batch).collect()) == [1, 3]


def test_diff_counts_stream_revises_as_late_rows_arrive(spark, scratch_dir):
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    results = os.path.join(scratch_dir, "results")
    later = DAY + dt.timedelta(days=7)
    first = [assignment(1, "A1", "R1", "Material", "B1", "1", "1", "1"),
             assignment(2, "A2", "R2", "Material", "B1", "1", "1", "1")]
    second = [assignment(11, "A1", "R1", "Material", "B1", "1", "1", "1", source_file="F2.xlsx", data_date=later)]
    late = [assignment(12, "A3", "R3", "Material", "B1", "1", "1", "1", source_file="F2.xlsx", data_date=later)]
    _deliver(spark, landing, "d0", first + second)
    q = ingest.start_ingest(spark, os.path.join(landing, "*"), table, os.path.join(scratch_dir, "chk"))
    q.processAllAvailable()
    d = ingest.start_diff_key_counts(spark, table, results, os.path.join(scratch_dir, "chk-diff"))
    d.processAllAvailable()
    (c,) = ingest.current_diff_counts(spark, results).collect()
    assert (c.removed_rows, c.added_rows, c.both_rows) == (1, 0, 1)
    _deliver(spark, landing, "d1", late)
    q.processAllAvailable()
    d.processAllAvailable()
    q.stop()
    d.stop()
    (c,) = ingest.current_diff_counts(spark, results).collect()
    assert (c.removed_rows, c.added_rows, c.both_rows) == (1, 1, 1)


def test_export_names_of_digits_stay_text(spark, scratch_dir):
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    totals, counts = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "counts")
    rows = [assignment(i, "A1", "M1", "Material", "B1", "1", "1", "1", source_file=name, data_date=DAY + dt.timedelta(days=i))
            for i, name in enumerate(["0101", "0202"])]
    for part in range(2):
        _deliver(spark, landing, f"d{part}", rows[part:part + 1])
        streams = [(ingest.start_ingest, os.path.join(landing, "*"), table, "chk")]
        streams += [(ingest.start_material_totals, table, totals, "chk-t"), (ingest.start_diff_key_counts, table, counts, "chk-c")]
        for start, source, target, checkpoint in streams:
            query = start(spark, source, target, os.path.join(scratch_dir, checkpoint))
            query.processAllAvailable()
            query.stop()
    assert {r.source_file for r in ingest.read_ingested(spark, table).collect()} == {"0101", "0202"}
    assert {r.source_file for r in ingest.current_material_totals(spark, totals).collect()} == {"0101", "0202"}
    (pair,) = ingest.current_diff_counts(spark, counts).collect()
    assert (pair.before_file, pair.after_file, pair.both_rows) == ("0101", "0202", 1)


def test_folders_of_the_stored_table_do_not_grow_with_exports(spark, scratch_dir):
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    _deliver(spark, landing, "d0", [assignment(i, "A1", "M1", "Material", "B1", "1", "1", "1", source_file=f"F{i}.xlsx") for i in range(60)])
    query = ingest.start_ingest(spark, os.path.join(landing, "*"), table, os.path.join(scratch_dir, "chk"))
    query.processAllAvailable()
    query.stop()
    assert len([name for name in os.listdir(table) if "=" in name]) <= 32
    assert {r.source_file for r in ingest.read_ingested(spark, table).collect()} == {f"F{i}.xlsx" for i in range(60)}
