"""Landing raw export workbooks; every workbook here is made up for the tests."""

import os

from normcraft.plans import landing
from tests.fixtures import (GOLDEN_ASSIGNMENTS, GOLDEN_NORMS, norm, sheet, workbook, write_landed,
                            write_tables)

# Columns out of order, an unknown column, blank rows, and the data in the sheet part stored second.
ODD_BOOK = workbook(
    sheet(["task_id"], ["note"]),
    {
        1: [("A", "inlineStr", "target_qty"), ("B", "inlineStr", "task_id"), ("C", "inlineStr", "target_cost"), ("D", "inlineStr", "mood")],
        2: [("A", "n", "12.0"), ("B", "s", "0"), ("C", "n", "1.5E1")],
        4: [("A", "n", "1E-3"), ("B", "inlineStr", " a1 "), ("C", "inlineStr", "free")],
        5: [("D", "inlineStr", "fine")],
        6: [("A", "e", "#DIV/0!"), ("B", "inlineStr", "N/A"), ("C", "inlineStr", "free")],
        9: [("A", "inlineStr", "1,200"), ("B", "inlineStr", "#n/a")],
    },
    listed_first=1, shared=["<r><t>A</t></r><r><t>7</t></r><rPh><t>x</t></rPh>"],
)


def _landed(spark, scratch_dir, books, norms=GOLDEN_NORMS):
    base = write_tables(spark, os.path.join(scratch_dir, "in"), GOLDEN_ASSIGNMENTS, norms)
    write_landed(spark, base, books)
    return base


def test_cells_and_rows_are_read_as_they_stand(spark, scratch_dir):
    base = _landed(spark, scratch_dir, {"N.xlsx": (1, ODD_BOOK), "cut.xlsx": (1, ODD_BOOK[:300]), "none.xlsx": (1, b"")})
    out = os.path.join(scratch_dir, "out")
    rows = sorted(landing.scan_export_workbooks(spark, base, out).collect(), key=lambda r: r.row_ord)
    assert [(r.sheet_row, r.task_id, r.target_qty, r.target_cost, r.rsrc_id) for r in rows] == [
        (2, "A7", "12", 15.0, None), (4, " a1 ", "0.001", None, None), (9, "#n/a", "1,200", None, None)]
    listed = {r.source_file: r.status for r in spark.read.parquet(f"{out}/workbooks").collect()}
    assert listed == {"N.xlsx": "ok", "cut.xlsx": "unreadable", "none.xlsx": "unreadable"}
    assert spark.read.parquet(f"{out}/assignments").count() == len(GOLDEN_ASSIGNMENTS) + 3


def test_ordinals_stay_when_other_files_land(spark, scratch_dir):
    book = workbook(sheet(["task_id"], ["A1"], ["A2"]))
    base = _landed(spark, scratch_dir, {"B.xlsx": (2, book)})
    out = os.path.join(scratch_dir, "out")
    before = {(r.source_file, r.sheet_row): r.row_ord for r in landing.scan_export_workbooks(spark, base, out).collect()}
    write_landed(spark, base, {"A.xlsx": (1, book), "B.xlsx": (2, book), "C.xlsx": (3, book)})
    for folder in (out, out, os.path.join(scratch_dir, "afresh")):
        after = {(r.source_file, r.sheet_row): r.row_ord for r in landing.scan_export_workbooks(spark, base, folder).collect()}
        assert len(after) == len(set(after.values())) == 6 and before.items() <= after.items()
    assert spark.read.parquet(f"{out}/assignments").count() == len(GOLDEN_ASSIGNMENTS) + 6


def test_interrupted_landing_is_replaced(spark, scratch_dir):
    base = _landed(spark, scratch_dir, {"A.xlsx": (1, workbook(sheet(["task_id"], ["A1"])))})
    out = os.path.join(scratch_dir, "out")
    landing.scan_export_workbooks(spark, base, out)
    os.rename(f"{out}/workbooks", f"{out}/lost")
    assert landing.scan_export_workbooks(spark, base, out).count() == 1


def test_workbook_with_invalid_norm_types_is_rejected(spark, scratch_dir):
    base = _landed(spark, scratch_dir, {"N.xlsx": (1, workbook(sheet(["task_id"], ["A1"])))}, GOLDEN_NORMS + [norm(9, "B1", "X", "Crew", "1")])
    out = os.path.join(scratch_dir, "out")
    assert landing.fill_landed_workbooks(spark, base, out).count() == 0
    assert [(r.source_file, r.norm_ord) for r in spark.read.parquet(f"{out}/rejected").collect()] == [("N.xlsx", 9)]


def test_workbooks_stored_in_one_block_are_decoded_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(landing, "DECODED_BYTES", 1, raising=False)
    files = spark.createDataFrame([(f"W{i}.xlsx", bytearray(b"made up: no workbook")) for i in range(4)], "source_file string, content binary")
    decoded = landing._decoded(files.coalesce(1))
    assert decoded.rdd.getNumPartitions() > 4
    assert decoded.filter("sheet_row is null").count() == 4
