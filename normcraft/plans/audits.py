"""Landing and data-quality jobs over the raw export rows.

Every job counts delivery copies once (they share ``row_ord``) unless it is about
the copies themselves. Per-export results aggregate before shuffling, so a hot
export or activity is collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normcraft.functions import clean_text, is_junk_number, is_padded, parse_number, type_class
from normcraft.operators.clean import MEASURES, dedupe_copies, drop_copies, with_keys
from normcraft.operators.generate import activity_status
from normcraft.operators.joins import broadcast_bounded
from normcraft.operators.repair import fill_from_earlier
from normcraft.plans.common import clean_rows, load

KEY_COLUMNS = ("task_id", "rsrc_id", "user_field_130", "rsrc_type")
SECONDS_PER_WEEK = 7 * 24 * 3600


def landed_assignments(assignments: DataFrame, export_files: DataFrame) -> DataFrame:
    """Typed, cleaned assignment rows: one per row_ord, from listed export files only.

    Keeps every input column, with clean keys and type, parsed quantities, the type
    class and ``bad_qty`` (quantity cells present but not numbers).
    """
    listed = broadcast_bounded(export_files.select(F.col("source_file").alias("_listed")))
    rows = drop_copies(assignments).join(listed, F.col("source_file") == F.col("_listed"), "left_semi")
    bad = sum((is_junk_number(m).cast("int") for m in MEASURES), F.lit(0))
    return rows.withColumns(
        {
            "bad_qty": bad,
            "type_class": type_class("rsrc_type"),
            **{c: clean_text(c) for c in KEY_COLUMNS},
        }
    ).withColumns({m: parse_number(m) for m in MEASURES})


LANDED_COLUMNS = (
    "row_ord", "source_file", "proj_id", "data_date", "task_id", "rsrc_id", "rsrc_type", "type_class",
    "user_field_130", "target_qty", "act_qty", "remain_qty", "bad_qty",
)


def ingest_assignment_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed assignments table: one clean, typed row per row_ord of a listed export."""
    t = load(spark, base_dir)
    return landed_assignments(t.assignments, t.export_files).select(*LANDED_COLUMNS)


def land_assignment_exports(spark: SparkSession, base_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write the landed table partitioned by project, and rows with junk quantities to
    a quarantine table. Both are overwritten whole, so a rerun gives the same tables."""
    t = load(spark, base_dir)
    landed = landed_assignments(t.assignments, t.export_files)
    landed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("proj_id").parquet(table_path)
    landed.filter(F.col("bad_qty") > 0).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(quarantine_path)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export: rows, rows loaded more than seven days after the data date, first/last load."""
    rows = drop_copies(load(spark, base_dir).assignments, ("row_ord", "source_file", "proj_id", "data_date", "loaded_at"))
    late = (F.unix_micros("loaded_at") - F.unix_micros("data_date")) > SECONDS_PER_WEEK * 1_000_000
    # Text can only be aggregated by sorting, so the rows are first reduced by hashing, project included.
    per_project = rows.groupBy("source_file", "proj_id").agg(
        F.min("data_date").alias("data_date"),
        F.count("*").alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return per_project.groupBy("source_file").agg(
        F.first("proj_id").alias("proj_id"),
        F.min("data_date").alias("data_date"),
        F.sum("rows").alias("rows"),
        F.sum("late_rows").alias("late_rows"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )


def replayed_rows_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export: stored rows, distinct rows, rows delivered more than once, extra copies."""
    a = load(spark, base_dir).assignments
    per_row = a.groupBy("source_file", "row_ord").agg(F.count("*").alias("copies"))
    return per_row.groupBy("source_file").agg(
        F.sum("copies").alias("stored_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("copies") >= 2).alias("replayed_rows"),
        (F.sum("copies") - F.count("*")).alias("extra_copies"),
    )


def landing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed export file against the rows found for it and the project listing."""
    t = load(spark, base_dir)
    rows = dedupe_copies(t.assignments.select("row_ord", "source_file", "sheet_row", "data_date"))
    found = rows.groupBy(F.col("source_file").alias("r_file")).agg(
        F.count("*").alias("rows"),
        F.max("sheet_row").alias("max_sheet_row"),
        F.min("data_date").alias("min_date"),
        F.max("data_date").alias("max_date"),
    )
    projects = broadcast_bounded(t.projects.select(F.col("proj_id").alias("known_proj")).distinct())
    out = t.export_files.join(found, F.col("source_file") == F.col("r_file"), "left").join(
        projects, F.col("proj_id") == F.col("known_proj"), "left"
    )
    has_rows = F.coalesce(F.col("rows"), F.lit(0)) > 0
    return out.select(
        "source_file", "proj_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "max_sheet_row",
        F.when(has_rows, F.col("max_sheet_row") - 1 - F.col("rows")).cast("bigint").alias("gaps"),
        F.when(has_rows, (F.col("min_date") == F.col("data_date")) & (F.col("max_date") == F.col("data_date")))
        .otherwise(F.lit(True)).alias("date_matches"),
        F.col("known_proj").isNotNull().alias("project_known"),
    )


def key_whitespace_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export and key column: padded cells, blank cells and nulls."""
    rows = dedupe_copies(load(spark, base_dir).assignments.select("row_ord", "source_file", *KEY_COLUMNS))
    aggs = []
    for c in KEY_COLUMNS:
        aggs += [
            F.count_if(is_padded(c)).alias(f"{c}__padded"),
            F.count_if(clean_text(c) == "").alias(f"{c}__blank"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    wide = rows.groupBy("source_file").agg(*aggs)
    stacked = F.explode(
        F.array(*(
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__padded").alias("padded"),
                     F.col(f"{c}__blank").alias("blank"), F.col(f"{c}__nulls").alias("nulls"))
            for c in KEY_COLUMNS
        ))
    ).alias("s")
    return wide.select("source_file", stacked).select("source_file", "s.*")


def junk_quantity_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quantity cell that is present but not a number, with its raw text."""
    rows = dedupe_copies(load(spark, base_dir).assignments.select("row_ord", "source_file", *MEASURES))
    cells = F.explode(F.array(*(F.struct(F.lit(m).alias("column_name"), F.col(m).alias("raw")) for m in MEASURES))).alias("c")
    return (
        rows.select("row_ord", "source_file", cells)
        .filter(is_junk_number("c.raw"))
        .select("row_ord", "c.column_name", "source_file", "c.raw")
    )


def status_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities whose rows in one export carry different statuses, or none."""
    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "source_file", "task_id", "TASK__status_code"))
    status = F.col("TASK__status_code")
    first = F.min(F.when(status.isNotNull(), F.struct(F.col("row_ord"), status.alias("s"))))
    per = rows.groupBy("source_file", "task_key").agg(
        F.array_sort(F.collect_set(status)).alias("statuses"), first.getField("s").alias("chosen")
    )
    n = F.size("statuses")
    return per.filter((n >= 2) | (n == 0)).select(
        "source_file", F.col("task_key").alias("task_id"), "statuses", "chosen"
    )


# Rows that one task groups by key.
KEYED_ROWS = 250_000


def duplicate_assignment_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(export, task, resource) keys assigned more than once.

    Nearly every row has a key of its own, so adding up before the shuffle would save nothing
    and hold all rows of a task in memory. Rows are shuffled by key instead, once, to tasks
    whose number grows with the table.
    """
    assignments, key = load(spark, base_dir).assignments, ("source_file", "task_key", "rsrc_key")
    rows = with_keys(assignments.select("row_ord", "source_file", "task_id", "rsrc_id", "user_field_130"))
    tasks = 1 + assignments.count() // KEYED_ROWS
    once = rows.select("row_ord", *key, "item_key").repartition(tasks, *key).distinct()
    by_item = once.groupBy(*key, "item_key").agg(F.count("*").alias("n"), F.min("row_ord").alias("first"))
    per = by_item.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.count("*").alias("items"), F.min("first").alias("first_row_ord"))
    return per.filter(F.col("rows") >= 2).select(
        "source_file", F.col("task_key").alias("task_id"), F.col("rsrc_key").alias("rsrc_id"),
        "rows", "items", "first_row_ord",
    )


def units_balance_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose actual plus remaining units differ from budgeted units."""
    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "source_file", "target_qty", "act_qty", "remain_qty"))
    gap = F.col("actual") + F.col("remaining") - F.col("budgeted")
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("budgeted"))
    return rows.filter(
        F.col("budgeted").isNotNull() & F.col("actual").isNotNull() & F.col("remaining").isNotNull()
        & (F.abs(gap) > tol)
    ).select(
        "row_ord", "source_file", F.col("budgeted"), F.col("actual"), F.col("remaining"), gap.alias("gap")
    )


def cross_project_task_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity IDs used by two or more projects."""
    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "proj_id", "task_id")).filter(F.col("task_key").isNotNull())
    per = rows.groupBy("task_key").agg(
        F.countDistinct("proj_id").alias("projects"), F.count("*").alias("rows")
    )
    return per.filter(F.col("projects") >= 2).select(F.col("task_key").alias("task_id"), "projects", "rows")


def delete_flagged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows exported with the delete flag set to Y."""
    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "source_file", "task_id", "rsrc_id", "delete_record_flag"))
    return rows.filter(F.upper(clean_text("delete_record_flag")) == "Y").select(
        "row_ord", "source_file", F.col("task_key").alias("task_id"), F.col("rsrc_key").alias("rsrc_id")
    )


def blank_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export: rows with a missing or blank activity, resource or BOQ item."""
    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "source_file", "task_id", "rsrc_id", "user_field_130"))
    return rows.groupBy("source_file").agg(
        F.count_if(F.col("task_key").isNull()).alias("no_task"),
        F.count_if(F.col("rsrc_key").isNull()).alias("no_rsrc"),
        F.count_if(F.col("item_key").isNull()).alias("no_item"),
        F.count_if(F.col("task_key") == "").alias("blank_task"),
        F.count_if(F.col("rsrc_key") == "").alias("blank_rsrc"),
        F.count_if(F.col("item_key") == "").alias("blank_item"),
    )


def activities_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities per export and status (a missing status is its own group)."""
    st = activity_status(clean_rows(load(spark, base_dir), columns=("row_ord", "source_file", "task_id", "TASK__status_code")))
    return st.groupBy("source_file", "status").agg(F.count("*").alias("activities"))


def repair_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with missing BOQ items and unreadable quantities filled from the project's earlier exports."""
    columns = ("row_ord", "source_file", "proj_id", "data_date", "task_id", "rsrc_id", "user_field_130", *MEASURES)
    return fill_from_earlier(clean_rows(load(spark, base_dir), columns=columns)).select(
        "row_ord", "source_file", F.col("task_key").alias("task_id"), F.col("rsrc_key").alias("rsrc_id"),
        F.col("item_key").alias("user_field_130"), F.col("budgeted").alias("target_qty"),
        F.col("actual").alias("act_qty"), F.col("remaining").alias("remain_qty"), "filled",
    )
