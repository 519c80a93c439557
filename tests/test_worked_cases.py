"""Hand-worked cases for jobs that look norms up by date, spread needs over weeks or
compare repeated norms."""

import datetime as dt
import os

from normcraft.plans import calculators, reports
from normcraft.sources.tables import table_path
from tests.fixtures import DAY, assignment, norm, write_tables

WEEK = dt.timedelta(days=7)
NORMS = [norm(1, "B1", "EQ1", "Nonlabor", "1"), norm(2, "B1", "EQ1", "Nonlabor", "3"), norm(3, "B1", "LB1", "Labor", "2")]


def _export(number: int, proj: str, first: int, remain: str, weeks: int = 0) -> list[dict]:
    """A material, an equipment and a labor row of one activity."""
    of = {"source_file": f"{proj}-{number}.xlsx", "proj_id": proj, "data_date": DAY + weeks * WEEK}
    return [
        assignment(first, "A1", "M1", "Material", "B1", "10", "4", remain, **of),
        assignment(first + 1, "A1 ", "EQ1", "NonLabor", "B1", "1", "1", "1", **of),
        assignment(first + 2, "A1", "LB1", "labor", "B9", "1", "1", "1", **of),  # no norm for this item
    ]


def test_forecast_spreads_latest_needs_up_to_the_planned_finish(spark, scratch_dir):
    rows = _export(1, "P1", 1, "99") + _export(2, "P1", 11, "6", weeks=1) + _export(1, "P2", 21, "5", weeks=2)
    projects = [{"proj_id": p, "proj_name": p, "boq_file": "NS.xlsx", "plan_start": DAY, "plan_finish": DAY + finish}
                for p, finish in (("P1", 2 * WEEK + dt.timedelta(days=3)), ("P2", WEEK))]  # P2 is late already
    base = write_tables(spark, os.path.join(scratch_dir, "in"), rows + rows[-2:], NORMS, projects)
    monday = DAY.date()
    assert sorted(map(tuple, calculators.weekly_resource_forecast(spark, base).collect())) == [
        (monday + WEEK, "EQ1", "Nonlabor", 9.0, 1), (monday + WEEK, "LB1", "Labor", 0.0, 1),
        (monday + 2 * WEEK, "EQ1", "Nonlabor", 9.0 + 15.0, 2), (monday + 2 * WEEK, "LB1", "Labor", 0.0, 2),
    ]


def test_revision_impact_compares_first_and_last_norm(spark, scratch_dir):
    base = write_tables(spark, os.path.join(scratch_dir, "in"), _export(1, "P1", 1, "6"), NORMS)
    assert list(map(tuple, reports.norm_revision_impact(spark, base).collect())) == [("P1-1.xlsx", 1, 10.0, 30.0)]


def test_norms_in_force_are_those_issued_last_before_the_export(spark, scratch_dir):
    rows = [r for i in range(3) for r in _export(i, "P1", 1 + 10 * i, "6", weeks=i)]
    base = write_tables(spark, os.path.join(scratch_dir, "in"), rows, NORMS)
    lines = [  # version 1 is issued with its first line, in the second week; version 2 after the last export
        (1, "P1", 1, "B1", "EQ1", "7", DAY + 2 * WEEK), (2, "P1", 1, " B1", "EQ1", ".5", DAY + WEEK),
        (3, "P1", 2, "B1", "EQ1", "100", DAY + 3 * WEEK), (4, "P2", 3, "B1", "EQ1", "100", DAY),
    ]
    schema = "line_ord long, proj_id string, version int, boq_item string, boq_rsrc_id string, norm string, issued_at timestamp"
    spark.createDataFrame(lines, schema).write.parquet(table_path(base, "project_norms"))
    got = calculators.recalculate_with_norms_in_force(spark, base).orderBy("row_ord").collect()
    assert [(r.row_ord, r.version, r.norm, r.budgeted, r.actual, r.remaining) for r in got] == [
        (2, None, None, 0.0, 0.0, 0.0), (3, None, None, 0.0, 0.0, 0.0),
        (12, 1, 0.5, 5.0, 2.0, 3.0), (13, 1, None, 0.0, 0.0, 0.0),
        (22, 1, 0.5, 5.0, 2.0, 3.0), (23, 1, None, 0.0, 0.0, 0.0),
    ]
