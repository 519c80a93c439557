"""Small hand-built planning tables written as a landing directory for a test.

All rows are made up for the tests. Missing assignment columns take defaults:
one export 'F1.xlsx' of project 'P1' on 2025-01-06, norm set 'NS.xlsx'.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from normcraft.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 1, 6)


def assignment(row_ord, task_id, rsrc_id, rsrc_type, item, target, actual, remain, status=None, **extra):
    row = {
        "row_ord": row_ord,
        "source_file": "F1.xlsx",
        "sheet_row": row_ord + 1,
        "proj_id": "P1",
        "data_date": DAY,
        "loaded_at": DAY + dt.timedelta(days=1),
        "task_id": task_id,
        "rsrc_id": rsrc_id,
        "TASK__status_code": status,
        "rsrc_type": rsrc_type,
        "target_qty": target,
        "act_qty": actual,
        "remain_qty": remain,
        "user_field_130": item,
    }
    row.update(extra)
    return row


def norm(norm_ord, item, rsrc_id, rsrc_type, value, boq_file="NS.xlsx"):
    return {"norm_ord": norm_ord, "boq_file": boq_file, "boq_item": item, "boq_rsrc_id": rsrc_id,
            "boq_rsrc_type": rsrc_type, "norm": value}


def write_tables(spark, base_dir, assignments, norms, projects=None, export_files=None):
    projects = projects or [{"proj_id": "P1", "proj_name": "Test", "boq_file": "NS.xlsx",
                             "plan_start": DAY, "plan_finish": DAY}]
    if export_files is None:
        files = {}
        for a in assignments:
            files.setdefault(a["source_file"], a)
        export_files = [{"source_file": f, "proj_id": a["proj_id"], "data_date": a["data_date"],
                         "modified_at": a["data_date"], "sheet_name": "TASKRSRC"} for f, a in files.items()]
    for name, rows in (("assignments", assignments), ("boq_norms", norms), ("projects", projects),
                       ("export_files", export_files)):
        schema = SCHEMAS[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(base_dir, f"{name}.parquet"))
    return base_dir


# The worked example: nine assignment rows and three norm lines.
GOLDEN_ASSIGNMENTS = [
    assignment(1, "A1", "M1", "Material", "B1", "100", "40", "60"),
    assignment(2, " A1 ", "M2", " material ", " B1", "50", "tbd", "50", status="Active"),
    assignment(3, "A1", "EQ1", "Nonlabor", "B1", "7", "7", "7", status="Complete"),
    assignment(4, "A1", "LB1", "Labor", "B2", "9", "9", "9", status="Active"),
    assignment(5, "A2", "EQ1", "NONLABOR", "B1", "5", "5", "5", status="Planned"),
    assignment(6, "A3", "M1", "Material", "B3", "x", None, None),
    assignment(7, "A3", "EQ2", "Nonlabor", "B3", "3", "3", "3"),
    assignment(8, "A4", "M1", "Material", None, "8", "2", "6", status="Planned"),
    assignment(9, "A4", "EQ9", "Nonlabor", None, "1", "1", "1", status="Planned"),
]
GOLDEN_NORMS = [
    norm(1, "B1", "EQ1", "Nonlabor", "0.5"),
    norm(2, "B1", "LB1", " labor ", "2"),
    norm(3, "B3", "EQ2", "NONLABOR", "4"),
]


def workbook(*sheets, listed_first=0, shared=()):
    """Bytes of a made-up workbook. A sheet is {row number: [(column letter, cell type, value)]};
    the sheet at ``listed_first`` comes first in the workbook's own order."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    order = [listed_first, *(i for i in range(len(sheets)) if i != listed_first)]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as book:
        for i, rows in enumerate(sheets):
            cells = {n: "".join(f'<c r="{c}{n}" t="{kind}">' + (f"<is><t>{v}</t></is>" if kind == "inlineStr" else f"<v>{v}</v>") + "</c>"
                                for c, kind, v in row) for n, row in rows.items()}
            book.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {main}><sheetData>" + "".join(
                f'<row r="{n}">{c}</row>' for n, c in cells.items()) + "</sheetData></worksheet>")
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="S{i}" sheetId="{i + 1}" r:id="r{i}"/>' for i in order) + "</sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/sheet{i}.xml"/>' for i in order) + "</Relationships>")
        if shared:
            book.writestr("xl/sharedStrings.xml", f"<sst {main}>" + "".join(f"<si>{s}</si>" for s in shared) + "</sst>")
    return buffer.getvalue()


def sheet(header, *records):
    """Sheet of text cells for ``workbook``: the header in row 1, records from row 2."""
    return {n: [(chr(65 + i), "inlineStr", v) for i, v in enumerate(r) if v is not None] for n, r in enumerate([header, *records], 1)}


def write_landed(spark, base_dir, books):
    """Landed workbooks from {file name: (day of landing, bytes)}."""
    rows = [(name, "P1", DAY, DAY + dt.timedelta(days=day), bytearray(content)) for name, (day, content) in books.items()]
    schema = "source_file string, proj_id string, data_date timestamp, landed_at timestamp, content binary"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(base_dir, "landed_workbooks.parquet"))
