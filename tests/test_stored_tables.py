import datetime as dt
import os

from normcraft.plans import audits, calculators, norm_sets
from normcraft.sources.tables import read_table
from tests.fixtures import GOLDEN_ASSIGNMENTS, GOLDEN_NORMS, assignment, norm, write_tables
from tests.helpers import assert_same


def test_landing_writes_table_and_quarantine_and_reruns_the_same(spark, scratch_dir):
    base = write_tables(spark, os.path.join(scratch_dir, "in"), GOLDEN_ASSIGNMENTS + GOLDEN_ASSIGNMENTS[:2], GOLDEN_NORMS)
    table, quarantine = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "quarantine")
    for _ in range(2):
        audits.land_assignment_exports(spark, base, table, quarantine)
        landed = spark.read.parquet(table)
        assert landed.count() == 9 and os.path.isdir(os.path.join(table, "proj_id=P1"))
        assert sorted(r.row_ord for r in spark.read.parquet(quarantine).collect()) == [2, 6]


def test_stored_recalculation_leaves_rejected_exports_alone(spark, scratch_dir):
    # EQ5 has two norm lines, so the export with an EQ5 row is rejected.
    norms = GOLDEN_NORMS + [norm(8, "B1", "EQ5", "Nonlabor", "1"), norm(9, "B1", "EQ5", "Nonlabor", "2")]
    blocked = [assignment(20, " A1 ", "EQ5", "Nonlabor", "B1", " 3 ", "tbd", None, source_file="F2.xlsx"),
               assignment(21, "A1", "M1", "Material", "B1", "10", "1,5", "9", source_file="F2.xlsx")]
    base = write_tables(spark, os.path.join(scratch_dir, "in"), GOLDEN_ASSIGNMENTS + GOLDEN_ASSIGNMENTS[:3] + blocked, norms)
    out = os.path.join(scratch_dir, "out")
    first = {r.row_ord: r for r in calculators.store_recalculated_units(spark, base, out).collect()}
    again = {r.row_ord: r for r in calculators.store_recalculated_units(spark, base, out).collect()}
    assert sorted(first) == [*range(1, 10), 20, 21] and first == again
    assert (first[3].budgeted, first[3].recalculated, first[2].actual) == (75.0, True, None)
    assert (first[20].task_id, first[20].target_qty, first[20].act_qty, first[20].budgeted) == (" A1 ", " 3 ", "tbd", 3.0)
    assert not first[20].recalculated and not first[21].recalculated
    reports = [d for d in os.listdir(out) if d.startswith("rejected-")]
    assert all({r.source_file for r in spark.read.parquet(os.path.join(out, d)).collect()} == {"F2.xlsx"} for d in reports)


def test_stored_recalculation_holds_the_rows_of_the_recalculation(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    stored = calculators.store_recalculated_units(spark, base).cache()
    assert stored.count() == read_table(spark, base, "assignments").select("row_ord").distinct().count()
    columns = ["row_ord", "task_id", "budgeted", "actual", "remaining"]
    expected = calculators.recalculate_nonlabor(spark, base).select("row_ord", "task_id", "target_qty", "act_qty", "remain_qty")
    assert_same(stored.filter("recalculated").select(*columns).toPandas(), expected.toDF(*columns).toPandas())


def test_second_stored_recalculation_changes_no_text(spark, sf_mid, scratch_dir):
    columns = ("row_ord", "target_qty", "act_qty", "remain_qty")
    first = calculators.store_recalculated_units(spark, sf_mid, scratch_dir).select(*columns).toPandas()
    second = calculators.store_recalculated_units(spark, sf_mid, scratch_dir).select(*columns).toPandas()
    assert first.sort_values("row_ord", ignore_index=True).equals(second.sort_values("row_ord", ignore_index=True))


def test_norm_changes_between_versions(spark, scratch_dir):
    lines = [
        (1, "P1", 1, "B1", "R1", "2"), (2, "P1", 1, "B1", "R2", "5"), (3, "P1", 1, None, "R3", "x"), (4, "P1", 1, "B2", "R1", "1"),
        (5, "P1", 3, " B1", "R1", " 2.0 "), (6, "P1", 3, "B1", "R2", "5"), (7, "P1", 3, "B1", "R2", "6"),
        (8, "P1", 3, None, "R3", "7"), (9, "P1", 3, "B3", "R1", "tbd"), (10, "P2", 1, "B1", "R1", "2"),
    ]
    schema = "line_ord long, proj_id string, version int, boq_item string, boq_rsrc_id string, norm string"
    spark.createDataFrame(lines, schema).write.parquet(os.path.join(scratch_dir, "project_norms.parquet"))
    got = {tuple(r) for r in norm_sets.norm_set_changes(spark, scratch_dir).collect()}
    assert got == {
        ("P1", 1, 3, "B1", "R2", "revised", 5.0, 6.0), ("P1", 1, 3, None, "R3", "revised", None, 7.0),
        ("P1", 1, 3, "B2", "R1", "removed", 1.0, None), ("P1", 1, 3, "B3", "R1", "added", None, None),
    }
