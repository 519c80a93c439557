"""Declared schemas and readers for the landed planning tables.

A landing directory holds one Parquet dataset per table (``<base>/<name>.parquet``).
Reading with a declared schema avoids a footer-inference pass over every file and
makes a drifted export fail loudly instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from normcraft.operators.joins import Size, measure

_S, _D, _L, _I, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()

ASSIGNMENTS_SCHEMA = T.StructType(
    [
        T.StructField("row_ord", _L),
        T.StructField("source_file", _S),
        T.StructField("sheet_row", _I),
        T.StructField("proj_id", _S),
        T.StructField("data_date", _TS),
        T.StructField("loaded_at", _TS),
        T.StructField("task_id", _S),
        T.StructField("rsrc_id", _S),
        T.StructField("TASK__status_code", _S),
        T.StructField("role_id", _S),
        T.StructField("acct_id", _S),
        T.StructField("rsrc_type", _S),
        T.StructField("rsrc__rsrc_name", _S),
        T.StructField("target_cost", _D),
        T.StructField("act_cost", _D),
        T.StructField("remain_cost", _D),
        T.StructField("target_qty", _S),
        T.StructField("act_qty", _S),
        T.StructField("remain_qty", _S),
        T.StructField("user_field_130", _S),
        T.StructField("user_field_131", _S),
        T.StructField("delete_record_flag", _S),
    ]
)

BOQ_NORMS_SCHEMA = T.StructType(
    [
        T.StructField("norm_ord", _L),
        T.StructField("boq_file", _S),
        T.StructField("boq_item", _S),
        T.StructField("boq_rsrc_id", _S),
        T.StructField("boq_rsrc_type", _S),
        T.StructField("norm", _S),
        T.StructField("norm_unit", _S),
        T.StructField("description", _S),
    ]
)

PROJECTS_SCHEMA = T.StructType(
    [
        T.StructField("proj_id", _S),
        T.StructField("proj_name", _S),
        T.StructField("boq_file", _S),
        T.StructField("region", _S),
        T.StructField("plan_start", _TS),
        T.StructField("plan_finish", _TS),
    ]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", _S),
        T.StructField("proj_id", _S),
        T.StructField("data_date", _TS),
        T.StructField("modified_at", _TS),
        T.StructField("sheet_name", _S),
    ]
)

SCHEMAS = {
    "assignments": ASSIGNMENTS_SCHEMA,
    "boq_norms": BOQ_NORMS_SCHEMA,
    "projects": PROJECTS_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class PlanningTables:
    """The four landed tables of one planning area, read lazily."""

    assignments: DataFrame
    boq_norms: DataFrame
    projects: DataFrame
    export_files: DataFrame
    _sizes: dict = field(default_factory=dict, compare=False, repr=False)

    def size(self, name: str) -> Size:
        """Size of one of the tables, measured once per load; it bounds the lookups
        derived from the table."""
        if name not in self._sizes:
            self._sizes[name] = measure(getattr(self, name))
        return self._sizes[name]

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "PlanningTables":
        return cls(*(read_table(spark, base_dir, n) for n in SCHEMAS))
