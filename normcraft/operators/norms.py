"""Norm-set operators: validation, repeated keys and the effective norm per key.

Norm sets are small (tens of thousands of lines, fixed as the schedules grow), so
every result here is a lookup that the calculators broadcast after a size check.
A norm key is (boq_file, clean item, clean resource) with null equal to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_NORM_TYPES = ("Labor", "Nonlabor")
NORM_KEY = ("boq_file", "n_item", "n_rsrc")


def type_is_valid(col: str = "n_type"):
    return F.coalesce(F.col(col).isin(*VALID_NORM_TYPES), F.lit(False))


def norm_key_summary(norms: DataFrame) -> DataFrame:
    """One row per norm key: line count, first and last line and their norms.

    The last line (highest norm_ord, i.e. latest in the sheet) is the one that wins
    when a key is repeated; its norm is kept even when it is missing.
    """
    return norms.groupBy(*NORM_KEY).agg(
        F.count("*").alias("lines"),
        F.countDistinct("n_norm").alias("distinct_norms"),
        F.max("norm_ord").alias("last_norm_ord"),
        F.max_by("n_norm", "norm_ord").alias("last_norm"),
        F.min("norm_ord").alias("first_norm_ord"),
        F.min_by("n_norm", "norm_ord").alias("first_norm"),
    )


def effective_norms(norms: DataFrame) -> DataFrame:
    """One norm per (set, item, resource): the last line's parsed norm."""
    return norm_key_summary(norms).select(
        "boq_file",
        F.col("n_item").alias("boq_item"),
        F.col("n_rsrc").alias("rsrc_id"),
        F.col("last_norm_ord").alias("norm_ord"),
        F.col("last_norm").alias("norm"),
        "lines",
    )


def duplicate_norm_keys(norms: DataFrame) -> DataFrame:
    """Norm keys held by two or more lines, with the competing and winning norms."""
    return (
        norm_key_summary(norms)
        .filter(F.col("lines") >= 2)
        .select(
            "boq_file",
            F.col("n_item").alias("boq_item"),
            F.col("n_rsrc").alias("rsrc_id"),
            "lines",
            "distinct_norms",
            "last_norm_ord",
            "last_norm",
        )
    )


def invalid_norm_types(norms: DataFrame) -> DataFrame:
    """Norm lines whose title-cased type is missing or neither Labor nor Nonlabor."""
    return norms.filter(~type_is_valid()).select(
        "norm_ord",
        "boq_file",
        F.col("n_rsrc").alias("rsrc_id"),
        F.col("n_type_raw").alias("raw_type"),
        F.col("n_type").alias("titled_type"),
    )


def invalid_sets(norms: DataFrame) -> DataFrame:
    """Norm sets holding at least one invalid type; typed generation rejects them."""
    return norms.filter(~type_is_valid()).select("boq_file").distinct()
