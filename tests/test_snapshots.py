import datetime as dt
import os
from tests.fixtures import DAY, GOLDEN_NORMS, assignment, write_tables

LATER = DAY + dt.timedelta(days=7)


def _snapshot_tables(spark, base):
    before = [("A1", "R1", "10"), ("A1", "R1", "11"), (" A2 ", "R2", "20"), ("A3", "R3", "30"),
              ("A3", "R3", "31"), ("A5", None, "50")]
    after = [("A1", "R1", "12"), ("A1", "R1", "13"), ("A2", "R2", "20"), ("A4", "R4", "40"), ("A5", None, "51")]
    rows = [assignment(i + 1, t, r, "Material", "B1", q, None, None, source_file="F1.xlsx")
            for i, (t, r, q) in enumerate(before)]
    rows += [assignment(100 + i, t, r, "Material", "B1", q, None, None, source_file="F2.xlsx", data_date=LATER)
             for i, (t, r, q) in enumerate(after)]
    return write_tables(spark, base, rows, GOLDEN_NORMS)


def test_generated_rows_are_written_in_order_per_export(spark, scratch_dir):
    from normcraft.plans import calculators
    from tests.fixtures import GOLDEN_ASSIGNMENTS, GOLDEN_NORMS, write_tables

    base = write_tables(spark, os.path.join(scratch_dir, "ord"), GOLDEN_ASSIGNMENTS, GOLDEN_NORMS)
    out = os.path.join(scratch_dir, "gen-out")
    calculators.write_generated(calculators.assign_labor_nonlabor(spark, base), out)
    part = os.path.join(out, "source_file=F1.xlsx")
    files = sorted(f for f in os.listdir(part) if f.endswith(".parquet"))
    import pyarrow.parquet as pq

    rows = [r for f in files for r in pq.read_table(os.path.join(part, f)).to_pylist()]
    keys = [(r["generated"], r["row_ord"], r["norm_ord"] or 0) for r in rows]
    assert len(rows) == 19 and keys == sorted(keys)
