"""Hand-worked cases for progress, costs, repairs and the written units report."""

import datetime as dt
import os

import pytest

from normcraft.operators.schema import REPORT_HEADINGS
from normcraft.plans import audits, calculators, progress
from tests.fixtures import DAY, GOLDEN_ASSIGNMENTS, GOLDEN_NORMS, assignment, norm, write_tables

LATER = {"source_file": "F2.xlsx", "data_date": DAY + dt.timedelta(days=7)}
LATEST = {"source_file": "F3.xlsx", "data_date": DAY + dt.timedelta(days=14)}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    rows = [
        assignment(1, "A1", "M1", "Material", "B1", "100", "20", "80"),
        assignment(2, "A1", "EQ1", "Nonlabor", "B1", "10", "12", "5", target_cost=50.0, remain_cost=7.0),
        assignment(3, "A1", "M1", "Material", "B1", "100", "48", "52", **LATER),
        assignment(4, "A1", "EQ1", "Nonlabor", "B1", "10", "30", "x", target_cost=70.0, **LATER),
    ]
    norms = [norm(1, "B1", "EQ1", "Nonlabor", "9"), norm(2, "B1", "EQ1", "Nonlabor", "0.5"), norm(3, "B1", "LB1", "Labor", "2")]
    return write_tables(spark, str(tmp_path_factory.mktemp("progress")), rows + rows[:1], norms)  # one row arrives twice


def test_cost_to_complete(spark, base):
    assert sorted(map(tuple, progress.cost_to_complete(spark, base).collect())) == [
        ("F1.xlsx", "EQ1", 40.0, 6.0, 240.0, 7.0), ("F1.xlsx", "LB1", 160.0, None, None, 0.0),
        ("F2.xlsx", "EQ1", 26.0, 6.0, 156.0, 0.0), ("F2.xlsx", "LB1", 104.0, None, None, 0.0),
    ]


def test_forecast_uses_the_pace_between_first_and_last_date(spark, base):
    (row,) = progress.forecast_item_finish(spark, base).collect()
    assert (row.boq_item, row.remaining, row.pace, row.days_left, row.days_planned) == ("B1", 52.0, 4.0, 13.0, -7.0)


def test_productivity_compares_growth(spark, base):
    (row,) = progress.productivity_between_exports(spark, base).collect()
    assert tuple(row) == ("F1.xlsx", "F2.xlsx", "EQ1", 1, 12.0, 30.0, 10.0, 24.0, pytest.approx(18 / 14))


def test_repair_takes_the_latest_agreed_value(spark, scratch_dir):
    rows = [
        assignment(1, "A1", "M1", "Material", "B1", "5", "1", "4"),
        assignment(2, "A1", "M1", "Material", "B1", "6.0", "1.0", "tbd", **LATER),
        assignment(3, "A1", "M1", "Material", "B2", "6", "1", None, **LATER),
        assignment(4, " A1", "M1 ", "Material", " ", "x", "", None, **LATEST),  # items disagree, remaining is older
        assignment(5, None, "M1", "Material", None, None, "1", "1", **LATEST),
        assignment(6, "", "M1", "Material", "B1", None, "1", "1", **LATEST),
    ]
    got = audits.repair_export_rows(spark, write_tables(spark, os.path.join(scratch_dir, "in"), rows, GOLDEN_NORMS))
    assert [tuple(r)[4:] for r in got.orderBy("row_ord").collect()] == [
        ("B1", 5.0, 1.0, 4.0, 0), ("B1", 6.0, 1.0, 4.0, 1), ("B2", 6.0, 1.0, 4.0, 1),
        ("", 6.0, 1.0, 4.0, 3), (None, None, 1.0, 1.0, 0), ("B1", None, 1.0, 1.0, 0),
    ]


def test_written_report_has_headings_and_all_rows(spark, scratch_dir):
    base = write_tables(spark, os.path.join(scratch_dir, "in"), GOLDEN_ASSIGNMENTS, GOLDEN_NORMS)
    out = os.path.join(scratch_dir, "report")
    for _ in range(2):  # writing again replaces the export
        written = calculators.write_equipment_report(spark, base, out)
    report = calculators.equipment_units_report(spark, base)
    assert set(REPORT_HEADINGS.values()) < set(spark.read.parquet(out).columns)
    assert written.columns == report.columns
    assert sorted(map(str, map(tuple, written.collect()))) == sorted(map(str, map(tuple, report.collect())))
