"""Cleaning of raw export rows and norm lines, done once per job.

Raw assignment rows may arrive twice: delivery copies share ``row_ord`` and are
identical in every column, and each job counts them once. The copies are removed
by a DISTINCT over only the columns the job needs: every column is a grouping key
of a plain hash aggregate (partial on the map side, then one shuffle whose hash
includes ``row_ord``, so it spreads evenly whatever the skew of exports or
activities). Keying on ``row_ord`` alone would keep first() of every other column,
which Spark can only run as a sort-based aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normcraft.functions import clean_text, fold_type, parse_number, title_case
from normcraft.operators.joins import Size, broadcast_bounded, measure

MEASURES = ("target_qty", "act_qty", "remain_qty")
UNITS = ("budgeted", "actual", "remaining")


# Columns the calculators and reports work from.
WORK_COLUMNS = (
    "row_ord", "source_file", "proj_id", "data_date", "task_id", "rsrc_id", "TASK__status_code",
    "rsrc_type", "user_field_130", "target_cost", "act_cost", "remain_cost",
    "target_qty", "act_qty", "remain_qty",
)

# Those that material totals, and units derived from them, need.
TOTALS_COLUMNS = (
    "row_ord", "source_file", "proj_id", "task_id", "rsrc_id", "rsrc_type", "user_field_130",
    "target_qty", "act_qty", "remain_qty",
)


def dedupe_copies(assignments: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``row_ord`` (copies are identical), keeping ``columns`` (all if None)."""
    rows = assignments.select(*columns) if columns else assignments
    return rows.distinct()


def drop_copies(assignments: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The rows of ``dedupe_copies``, for jobs that keep most columns or write the rows.

    Only the ordinals are shuffled, to find those that came more than once. Their rows alone
    go through the DISTINCT; all others stay where they are stored, in their order, which also
    keeps files written from them small. If the repeated ordinals are too many to broadcast,
    all rows go through the DISTINCT.
    """
    repeated = assignments.groupBy(F.col("row_ord").alias("_repeated")).count().filter("count > 1").select("_repeated")
    if not measure(repeated).fits_broadcast():
        return dedupe_copies(assignments, columns)
    rows = assignments.select(*columns) if columns else assignments
    is_repeated = F.col("row_ord") == F.col("_repeated")
    once = rows.join(F.broadcast(repeated), is_repeated, "left_anti")
    return once.unionByName(rows.join(F.broadcast(repeated), is_repeated, "left_semi").distinct())


def with_keys(rows: DataFrame) -> DataFrame:
    """Add clean join keys, the folded type and parsed units to assignment rows.

    task_key, rsrc_key, item_key: keys stripped of white space, case kept.
    type_key: lower-cased clean type; type_clean: clean type with its case.
    budgeted, actual, remaining: quantities parsed as numbers (junk is null).
    Only the derived columns whose source column is present are added.
    """
    derived = {
        "task_key": ("task_id", clean_text),
        "rsrc_key": ("rsrc_id", clean_text),
        "item_key": ("user_field_130", clean_text),
        "type_clean": ("rsrc_type", clean_text),
        "type_key": ("rsrc_type", fold_type),
        "budgeted": ("target_qty", parse_number),
        "actual": ("act_qty", parse_number),
        "remaining": ("remain_qty", parse_number),
    }
    present = set(rows.columns)
    return rows.withColumns({k: fn(src) for k, (src, fn) in derived.items() if src in present})


def clean_assignments(assignments: DataFrame, columns: tuple[str, ...] | None = WORK_COLUMNS) -> DataFrame:
    """Deduplicated assignment rows (``columns`` only) with clean keys and parsed units."""
    return with_keys(dedupe_copies(assignments, columns))


def with_norm_set(rows: DataFrame, projects: DataFrame, project_size: Size | None = None) -> DataFrame:
    """Attach each row's norm set (``boq_file``) through its project.

    The project listing is one row per project; it is broadcast after a size check
    (``project_size``, when the caller already knows the listing's size).
    """
    sets = broadcast_bounded(
        projects.select(F.col("proj_id").alias("p_proj_id"), F.col("boq_file")), size=project_size
    )
    return rows.join(sets, F.col("proj_id") == F.col("p_proj_id"), "left").drop("p_proj_id")


def clean_norms(boq_norms: DataFrame) -> DataFrame:
    """Norm lines with clean keys, title-cased type and parsed norm.

    Output: norm_ord, boq_file, n_item, n_rsrc, n_type_raw, n_type (title case), n_norm.
    """
    return boq_norms.select(
        "norm_ord",
        "boq_file",
        clean_text("boq_item").alias("n_item"),
        clean_text("boq_rsrc_id").alias("n_rsrc"),
        F.col("boq_rsrc_type").alias("n_type_raw"),
        title_case(clean_text("boq_rsrc_type")).alias("n_type"),
        parse_number("norm").alias("n_norm"),
    )
