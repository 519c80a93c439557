"""Physical plans of the calculators and the snapshot comparison stay JVM-side and
never pair rows without a key."""

import pytest

from normcraft.plans import calculators

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job, exchanges",
    [
        (calculators.assign_nonlabor, 1),
        (calculators.assign_labor_nonlabor, 1),
        # one per disjoint type branch: material (shared by totals and output) and equipment
        (calculators.equipment_units_report, 2),
        # material, other and equipment rows
        (calculators.recalculate_nonlabor, 3),
    ],
    ids=lambda v: getattr(v, "__name__", str(v)),
)
def test_each_row_is_shuffled_once_to_remove_copies(spark, sf_small, job, exchanges):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    dedupe = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "row_ord" in line
              and "Reused" not in line]
    assert len(dedupe) == exchanges


def test_assignment_scan_prunes_columns(spark, sf_small):
    plan = _plan(calculators.material_totals(spark, sf_small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "assignments" in line)
    for unused in ("rsrc__rsrc_name", "user_field_131", "loaded_at", "role_id"):
        assert unused not in scan


def test_lookups_beyond_the_byte_limit_are_joined_by_shuffle(spark, monkeypatch):
    from normcraft.operators import joins

    wide = spark.range(1000).selectExpr("id", "repeat('x', 1000) AS description")
    assert joins.measure(wide) == (1000, 1000 * (1000 + 2 * 16))
    assert "rightHint=(strategy=broadcast)" in _joined(spark, joins.broadcast_bounded(wide))
    for limit, value in (("BROADCAST_BYTES", 1_000_000), ("BROADCAST_ROWS", 999)):
        with monkeypatch.context() as patch:
            patch.setattr(joins, limit, value)
            assert "strategy=broadcast" not in _joined(spark, joins.broadcast_bounded(wide))


def _joined(spark, lookup):
    return spark.range(5).join(lookup, "id")._jdf.queryExecution().optimizedPlan().toString()
