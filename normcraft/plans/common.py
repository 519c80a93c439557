"""Shared loading for jobs: declared-schema reads, one cleaning pass, norm sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normcraft.operators.clean import WORK_COLUMNS, clean_assignments, clean_norms, with_keys, with_norm_set
from normcraft.operators.joins import Size
from normcraft.sources.tables import PlanningTables


def load(spark: SparkSession, base_dir: str) -> PlanningTables:
    return PlanningTables.load(spark, base_dir)


def clean_rows(tables: PlanningTables, with_sets: bool = False,
               columns: tuple[str, ...] | None = WORK_COLUMNS) -> DataFrame:
    """Deduplicated, cleaned assignment rows, optionally with each run's norm set.

    ``columns`` are the raw columns kept (all when None); removing copies shuffles
    exactly these, so jobs name the ones they need.
    """
    rows = clean_assignments(tables.assignments, columns)
    return with_norm_set(rows, tables.projects, tables.size("projects")) if with_sets else rows


def typed_generation_rows(tables: PlanningTables, norm_lines: DataFrame, bound: Size,
                          columns: tuple[str, ...] = WORK_COLUMNS) -> DataFrame:
    """Clean rows with norm sets, leaving out projects whose norm set fails the type
    check before copies are removed."""
    from normcraft.operators.generate import drop_rejected_projects

    kept = drop_rejected_projects(tables.assignments, tables.projects, norm_lines, bound,
                                  project_size=tables.size("projects"))
    return with_norm_set(clean_assignments(kept, columns), tables.projects, tables.size("projects"))


def keyed_rows(tables: PlanningTables, with_sets: bool = False) -> DataFrame:
    """Cleaned rows without removing delivery copies, for checks that copies cannot
    change (such as whether a run has an ambiguous norm match)."""
    rows = with_keys(tables.assignments)
    return with_norm_set(rows, tables.projects, tables.size("projects")) if with_sets else rows


def norms(tables: PlanningTables) -> DataFrame:
    return clean_norms(tables.boq_norms)


def norm_size(tables: PlanningTables) -> Size:
    """Size of the norm table; it bounds every norm lookup a job broadcasts."""
    return tables.size("boq_norms")
