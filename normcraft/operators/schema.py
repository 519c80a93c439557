"""Column-name mappings between schedule exports, the calculation's logical names
and BOQ norm-set sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Schedule export column -> logical name used in reports.
LOGICAL_NAMES = {
    "task_id": "Activity ID",
    "rsrc_id": "Resource ID",
    "rsrc_type": "Resource Type",
    "target_qty": "Budgeted Units",
    "act_qty": "Actual Units",
    "remain_qty": "Remaining Units",
    "user_field_130": "BOQ Item No.",
}

# Units report column -> heading of the report as planners read it.
REPORT_HEADINGS = {
    "task_id": "Activity ID",
    "rsrc_id": "Resource ID",
    "rsrc_type": "Resource Type",
    "boq_item": "BOQ Item No.",
    "budgeted_units": "Budgeted Units",
    "actual_units": "Actual Units",
    "remaining_units": "Remaining Units",
    "mat_budgeted": "Budgeted Units_MAT",
    "mat_actual": "Actual Units_MAT",
    "mat_remaining": "Remaining Units_MAT",
    "norm": "Qty/Unit (Norms)",
    "calc_budgeted": "Calc Budgeted Units",
    "calc_actual": "Calc Actual Units",
    "calc_remaining": "Calc Remaining Units",
    "calc_ok": "CALC_OK",
}

# Norm-set sheet header -> landed column name.
NORM_SHEET_NAMES = {
    "BOQ Item No.": "boq_item",
    "Resource ID": "boq_rsrc_id",
    "Resource Type": "boq_rsrc_type",
    "Qty/Unit (Norms)": "norm",
}


def _rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def to_logical_names(df: DataFrame) -> DataFrame:
    """Rename export columns to their logical names; absent columns are ignored."""
    return _rename(df, LOGICAL_NAMES)


def to_export_names(df: DataFrame) -> DataFrame:
    """Inverse of to_logical_names."""
    return _rename(df, {v: k for k, v in LOGICAL_NAMES.items()})


def to_report_headings(df: DataFrame) -> DataFrame:
    """Rename the columns of a units report to their headings."""
    return _rename(df, REPORT_HEADINGS)


def from_report_headings(df: DataFrame) -> DataFrame:
    """Inverse of to_report_headings."""
    return _rename(df, {v: k for k, v in REPORT_HEADINGS.items()})


def to_norm_names(df: DataFrame) -> DataFrame:
    """Rename norm-set sheet headers to landed names, so they cannot clash with
    assignment columns and need no quoting."""
    return _rename(df, NORM_SHEET_NAMES)
