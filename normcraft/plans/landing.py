"""Jobs that start from raw export workbooks as they land (``landed_workbooks``: one row
per file with its bytes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normcraft.functions import clean_text, parse_number, title_case
from normcraft.operators import generate
from normcraft.operators.clean import drop_copies, with_keys, with_norm_set
from normcraft.operators.joins import broadcast_bounded
from normcraft.operators.norms import invalid_norm_types
from normcraft.operators.schema import to_norm_names
from normcraft.plans.batch import default_dir
from normcraft.plans.common import load, norm_size, norms
from normcraft.session import checkpoint_dir
from normcraft.sources import workbooks
from normcraft.sources.storage import create_table, path_exists
from normcraft.sources.tables import ASSIGNMENTS_SCHEMA, table_path
from normcraft.sources.versions import read_table, replace_groups


# Workbook bytes that one task decodes: a few seconds' work.
DECODED_BYTES = 2**20


def _decoded(files: DataFrame) -> DataFrame:
    """Every workbook decoded once, whatever is read from the result.

    Workbooks are dealt out first: many of them fit into one block of a stored table, which
    a single task would read and decode.
    """
    checkpoint_dir(files.sparkSession)
    size = files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    dealt = files.repartition(1 + size // DECODED_BYTES)
    return workbooks.decode_workbooks(dealt, workbooks.EXPORT_SHEET_COLUMNS).checkpoint()


def scan_export_workbooks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the rows of landed export workbooks to a stored assignments table; returns them.

    The table ``<out_dir>/assignments`` starts as the rows landed so far, each once. Each
    run adds one folder, ``landing=<n>``, with the workbooks that are not listed in
    ``<out_dir>/workbooks`` yet, and then lists them there with their status, ``ok`` or
    ``unreadable``. A rerun after a failure replaces the landing that was not listed, so
    nothing is added twice.
    """
    out = (out_dir or default_dir(spark, "landed")).rstrip("/")
    table, listing = f"{out}/assignments", f"{out}/workbooks"
    landed = spark.read.parquet(table_path(base_dir, "landed_workbooks"))
    if not path_exists(spark, table):
        create_table(spark, drop_copies(load(spark, base_dir).assignments).withColumn("landing", F.lit(0)), table, ("landing",))
    new, landing = landed, 1
    if path_exists(spark, listing):
        listed = spark.read.parquet(listing)
        landing = 1 + listed.agg(F.max("landing")).first()[0]
        new = landed.join(listed.select("source_file"), "source_file", "left_anti")
    if not new.select("source_file").isEmpty():
        decoded = _decoded(new.select("source_file", "proj_id", "data_date", F.col("landed_at").alias("loaded_at"), "content"))
        before = spark.read.parquet(table).filter(F.col("landing") < landing)
        numbers = broadcast_bounded(workbooks.number_files(new, before.select("row_ord")))
        rows = workbooks.export_rows(decoded).join(numbers, "source_file").withColumn("row_ord", workbooks.row_ordinal())
        rows.select(*ASSIGNMENTS_SCHEMA.names).write.mode("overwrite").parquet(f"{table}/landing={landing}")
        unreadable = decoded.filter("sheet_row is null").select("source_file", F.lit("unreadable").alias("fault"))
        new.select("source_file").join(unreadable, "source_file", "left").select(
            "source_file", F.coalesce("fault", F.lit("ok")).alias("status")
        ).write.mode("overwrite").parquet(f"{listing}/landing={landing}")
    added = spark.read.parquet(table).filter("landing > 0").join(landed.select("source_file"), "source_file", "left_semi")
    first = ("source_file", "sheet_row", "row_ord")
    return added.select(*first, *(c for c in ASSIGNMENTS_SCHEMA.names if c not in first))


def fill_landed_workbooks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each landed workbook anew with BOQ-typed assignments generated and units
    calculated; returns the rows written, by their position in the workbook.

    Workbooks go to ``<out_dir>/workbooks``, the norm lines that reject a workbook to
    ``<out_dir>/rejected`` and the names of unreadable ones to ``<out_dir>/unreadable``.
    """
    out = (out_dir or default_dir(spark, "filled")).rstrip("/")
    t = load(spark, base_dir)
    nm, n, projects = norms(t), norm_size(t), t.size("projects")
    files = spark.read.parquet(table_path(base_dir, "landed_workbooks"))
    decoded = _decoded(files.select("source_file", "proj_id", "data_date", "content"))
    decoded.filter("sheet_row is null").select("source_file").write.mode("overwrite").parquet(f"{out}/unreadable")
    readable = files.select("source_file", "proj_id").join(
        decoded.filter("sheet_row is null").select("source_file"), "source_file", "left_anti")
    with_norm_set(readable, t.projects, projects).join(
        broadcast_bounded(invalid_norm_types(nm), size=n), "boq_file").write.mode("overwrite").parquet(f"{out}/rejected")

    rows = workbooks.export_rows(decoded).withColumn("row_ord", F.col("sheet_row").cast("bigint"))
    filled = generate.assign_labor_nonlabor(
        with_norm_set(with_keys(rows), t.projects, projects), nm, n, keep=("sheet_row",), blank=generate.DESCRIPTIVE_COLUMNS)
    filled = filled.withColumn("generated", F.col("norm_ord").isNotNull())
    positioned = workbooks.with_positions(filled, "source_file", ["generated", "sheet_row", "norm_ord"])
    workbooks.write_positioned(positioned, f"{out}/workbooks", workbooks.EXPORT_SHEET_COLUMNS)
    return positioned.select("source_file", "sheet_row", "norm_ord", (F.col("_pos") + 1).alias("position"),
                             *workbooks.EXPORT_SHEET_COLUMNS)


def land_norm_workbooks(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Land the norm workbooks in a folder as typed norm lines; returns the stored table.

    The lines go to the table ``<out_dir>/norms`` (``sources.versions``), where landing a
    workbook again replaces its lines. Workbooks without all four headings are refused and
    listed in ``<out_dir>/refused`` with the headings that are missing.
    """
    out = out_dir.rstrip("/")
    files = workbooks.workbook_files(spark, folder)
    workbooks.missing_headings(files, workbooks.NORM_SHEET_COLUMNS).write.mode("overwrite").parquet(f"{out}/refused")
    refused = spark.read.schema("source_file string, missing array<string>").parquet(f"{out}/refused")
    accepted = files.join(refused, "source_file", "left_anti").select(F.col("source_file").alias("boq_file"), "content")
    lines = to_norm_names(workbooks.decode_workbooks(accepted, workbooks.NORM_SHEET_COLUMNS)).select(
        "boq_file", "sheet_row", clean_text("boq_item").alias("boq_item"), clean_text("boq_rsrc_id").alias("boq_rsrc_id"),
        title_case(clean_text("boq_rsrc_type")).alias("boq_rsrc_type"), parse_number("norm").alias("norm"),
    )
    replace_groups(spark, lines, f"{out}/norms", "boq_file", covered=accepted.select("boq_file"), order=("sheet_row",))
    return read_table(spark, f"{out}/norms")
