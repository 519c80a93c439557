import os

import pytest

from normcraft.plans import calculators
from tests.fixtures import GOLDEN_ASSIGNMENTS, GOLDEN_NORMS, norm, write_tables


def _collect(df, key):
    return {key(r): r for r in df.collect()}


@pytest.fixture()
def golden(spark, scratch_dir):
    return write_tables(spark, os.path.join(scratch_dir, "golden"), GOLDEN_ASSIGNMENTS, GOLDEN_NORMS)


def _units(r, cols=("target_qty", "act_qty", "remain_qty")):
    return tuple(r[c] for c in cols)


def test_material_totals(spark, golden):
    got = _collect(calculators.material_totals(spark, golden), lambda r: (r.task_id, r.boq_item))
    assert set(got) == {("A1", "B1"), ("A3", "B3"), ("A4", None)}
    assert (got["A1", "B1"].mat_budgeted, got["A1", "B1"].mat_actual, got["A1", "B1"].mat_remaining) == (150, 40, 110)
    assert (got["A3", "B3"].mat_budgeted, got["A3", "B3"].mat_actual) == (0, 0)
    assert got["A4", None].mat_budgeted == 8 and got["A1", "B1"].rows == 2


def test_equipment_units_report(spark, golden):
    df = calculators.equipment_units_report(spark, golden)
    got = _collect(df, lambda r: r.row_ord)
    assert df.count() == 8 and set(got) == {1, 2, 3, 5, 6, 7, 8, 9}
    r3 = got[3]
    assert (r3.calc_budgeted, r3.calc_actual, r3.calc_remaining, r3.calc_ok) == (75, 20, 55, True)
    assert got[5].calc_budgeted is None and got[5].calc_ok is False
    assert got[7].calc_budgeted == 0 and got[7].calc_ok is True
    assert got[9].calc_ok is False and got[9].mat_budgeted == 8 and got[9].norm is None
    assert got[1].calc_ok is None and got[1].mat_budgeted is None
    assert got[2].actual_units is None and got[2].task_id == "A1" and got[2].rsrc_type == "material"


def test_recalculate_nonlabor(spark, golden):
    got = _collect(calculators.recalculate_nonlabor(spark, golden), lambda r: r.row_ord)
    assert len(got) == 9
    assert _units(got[3]) == (75, 20, 55)
    assert _units(got[4]) == (9, 9, 9)
    assert _units(got[5]) == (None, None, None)
    assert _units(got[2]) == (50, None, 50)
    assert _units(got[7]) == (0, 0, 0)
    assert _units(got[9]) == (None, None, None)
    assert got[2].user_field_130 == "B1" and got[2].task_id == "A1"


def test_assign_nonlabor(spark, golden):
    df = calculators.assign_nonlabor(spark, golden)
    rows = df.collect()
    assert len(rows) == 19
    gen = [r for r in rows if r.norm_ord is not None]
    assert len(gen) == 10
    assert all(r.rsrc_type == "Nonlabor" and r.TASK__status_code == "" and r.target_cost == 0 for r in gen)
    by_key = {}
    for r in gen:
        by_key.setdefault((r.task_id, r.rsrc_id), []).append(_units(r))
    assert by_key["A1", "EQ1"] == [(75, 20, 55)] * 3
    assert by_key["A1", "LB1"] == [(300, 80, 220)] * 3
    assert by_key["A2", "EQ1"] == [(None, None, None)]
    assert by_key["A3", "EQ2"] == [(0, 0, 0)] * 2
    existing = {r.row_ord: r for r in rows if r.norm_ord is None}
    assert _units(existing[4]) == (9, 9, 9) and _units(existing[5]) == (None, None, None)


def test_assign_labor_nonlabor(spark, golden):
    rows = calculators.assign_labor_nonlabor(spark, golden).collect()
    assert len(rows) == 19
    gen = {}
    for r in rows:
        if r.norm_ord is not None:
            gen.setdefault((r.task_id, r.rsrc_id), []).append((_units(r), r.rsrc_type, r.TASK__status_code))
    assert gen["A1", "EQ1"] == [((75, 20, 55), "Nonlabor", "Active")] * 3
    assert gen["A1", "LB1"] == [((300, 80, 220), "Labor", "Active")] * 3
    assert gen["A2", "LB1"] == [((0, 0, 0), "Labor", "Planned")]
    assert gen["A3", "EQ2"] == [((0, 0, 0), "Nonlabor", None)] * 2
    existing = {r.row_ord: r for r in rows if r.norm_ord is None}
    assert _units(existing[2]) == (50, 0, 50)
    assert _units(existing[4]) == (0, 0, 0)
    assert _units(existing[6]) == (0, 0, 0)
    assert existing[5].rsrc_type == "NONLABOR"


def test_duplicate_norm_key_rules(spark, scratch_dir):
    norms = GOLDEN_NORMS + [norm(4, "B1", "EQ1", "Nonlabor", "1.5")]
    base = write_tables(spark, os.path.join(scratch_dir, "dup"), GOLDEN_ASSIGNMENTS, norms)
    assert calculators.equipment_units_report(spark, base).count() == 10
    assert calculators.recalculate_nonlabor(spark, base).count() == 0
    assert calculators.rejected_recalculation_rows(spark, base).count() == 2
    rows = calculators.assign_nonlabor(spark, base).collect()
    assert len(rows) == 23
    a1eq1 = [_units(r) for r in rows if (r.task_id, r.rsrc_id) == ("A1", "EQ1")]
    assert a1eq1 and all(u == (225, 60, 165) for u in a1eq1)
    assert calculators.assign_labor_nonlabor(spark, base).count() == 23


def test_unmatched_duplicate_does_not_reject(spark, scratch_dir):
    norms = GOLDEN_NORMS + [norm(4, "B9", "EQ1", "Nonlabor", "1"), norm(5, "B9", "EQ1", "Nonlabor", "1")]
    base = write_tables(spark, os.path.join(scratch_dir, "dup9"), GOLDEN_ASSIGNMENTS, norms)
    assert calculators.recalculate_nonlabor(spark, base).count() == 9
    assert calculators.assign_nonlabor(spark, base).count() == 19


@pytest.mark.parametrize("bad_type", ["Material", "non-labor", None])
def test_invalid_type_rejects_typed_generation_only(spark, scratch_dir, bad_type):
    norms = GOLDEN_NORMS[:2] + [norm(3, "B3", "EQ2", bad_type, "4")]
    base = write_tables(spark, os.path.join(scratch_dir, f"bad{bad_type}"), GOLDEN_ASSIGNMENTS, norms)
    assert calculators.assign_labor_nonlabor(spark, base).count() == 0
    assert calculators.assign_nonlabor(spark, base).count() == 19
    assert calculators.recalculate_nonlabor(spark, base).count() == 9


def test_jobs_name_the_columns_that_files_lack(spark, golden, scratch_dir):
    from normcraft.plans import norm_sets

    lacking = os.path.join(scratch_dir, "lacking")
    for name in ("assignments", "projects", "export_files"):
        spark.read.parquet(os.path.join(golden, f"{name}.parquet")).write.parquet(os.path.join(lacking, f"{name}.parquet"))
    norms = spark.read.parquet(os.path.join(golden, "boq_norms.parquet")).drop("norm", "boq_rsrc_id")
    norms.write.parquet(os.path.join(lacking, "boq_norms.parquet"))
    for job in (calculators.assign_nonlabor, calculators.assign_labor_nonlabor, norm_sets.ingest_boq_norms):
        with pytest.raises(ValueError, match="boq_norms lacks boq_rsrc_id, norm"):
            job(spark, lacking)


def test_copies_count_once(spark, scratch_dir):
    rows = GOLDEN_ASSIGNMENTS + [GOLDEN_ASSIGNMENTS[0], GOLDEN_ASSIGNMENTS[2]]
    base = write_tables(spark, os.path.join(scratch_dir, "copies"), rows, GOLDEN_NORMS)
    got = _collect(calculators.material_totals(spark, base), lambda r: (r.task_id, r.boq_item))
    assert got["A1", "B1"].mat_budgeted == 150
    assert calculators.recalculate_nonlabor(spark, base).count() == 9


def test_missing_boq_resources(spark, scratch_dir):
    # A1 on B1 has EQ1 but not LB1; A3 on B3 has all that the BOQ lists; A4 has no item.
    base = write_tables(spark, os.path.join(scratch_dir, "missing"), GOLDEN_ASSIGNMENTS + GOLDEN_ASSIGNMENTS[:1],
                        GOLDEN_NORMS + [norm(9, "B1", "LB1", "Labor", "3"), norm(10, "B1", "LB2", "Labor", "?")])
    got = {tuple(r) for r in calculators.missing_boq_resources(spark, base).collect()}
    assert got == {("F1.xlsx", "A1", "B1", "LB1", 3.0, 450.0, 120.0, 330.0), ("F1.xlsx", "A1", "B1", "LB2", None, None, None, None)}
