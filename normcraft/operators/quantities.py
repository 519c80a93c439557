"""Material totals and the equipment calculators built on them.

    units(activity, item, resource) = SUM(material units of the activity and item)
                                      * norm(item, resource)

applied separately to budgeted, actual and remaining units.

Plan shape, the same for every calculator: the deduplicated rows feed one
aggregate (partial aggregation collapses hot activities on the map side) and one
linear chain: a shuffle join of every row to its (run, task, item) aggregate, then
broadcast joins to the norm lookups, then a projection. Nothing branches after the
shuffle join, so no exchange is computed twice; AQE splits the join's partitions
when one activity is hot, and the norm lookups (small, bounded by the size of the
norm table) never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normcraft.functions.numbers import exact_sum, total
from normcraft.functions.text import MATERIAL, NONLABOR
from normcraft.operators.clean import UNITS
from normcraft.operators.joins import Size, broadcast_bounded, measure, null_safe_keys
from normcraft.operators.norms import norm_key_summary

RUN_KEY = ("source_file", "task_key", "item_key")
_NORM_JOIN = [("boq_file", "l_file"), ("item_key", "l_item"), ("rsrc_key", "l_rsrc")]


def _is(kind: str) -> Column:
    return F.coalesce(F.col("type_key") == kind, F.lit(False))


def material_totals(rows: DataFrame, keys: tuple[str, ...] = RUN_KEY) -> DataFrame:
    """Sum budgeted, actual and remaining units of material rows per run, task and item.

    A group whose values are all missing totals 0; a group that does not exist has
    no row (so a lookup of it is null). ``rows`` counts the group's rows.

    The sums are conditional rather than behind a filter, so the aggregate reads the
    same rows as the rest of the job and shares its deduplication exchange.
    """
    material = F.col("type_key") == MATERIAL
    agg = rows.groupBy(*keys).agg(
        F.count_if(material).alias("rows"),
        *(exact_sum(F.when(material, F.col(u))).alias(f"_sum_{u}") for u in UNITS),
    )
    return agg.filter(F.col("rows") > 0).select(
        *keys,
        *(total(f"_sum_{u}").alias(f"mat_{u}") for u in UNITS),
        "rows",
    )


def attach_material_totals(rows: DataFrame, totals: DataFrame, how: str = "left") -> DataFrame:
    """Left-join the totals of each row's (run, task, item), null keys matching."""
    t = totals.select(
        *(F.col(k).alias(f"t_{k}") for k in RUN_KEY), *(f"mat_{u}" for u in UNITS)
    )
    joined = rows.join(t, null_safe_keys([(k, f"t_{k}") for k in RUN_KEY]), how)
    return joined.drop(*(f"t_{k}" for k in RUN_KEY))


def norm_bound(norms: DataFrame, norm_size: Size | None) -> Size:
    """Size bounding every lookup derived from the norm lines."""
    return norm_size or measure(norms)


def key_lookup(norms: DataFrame, norm_size: Size | None = None) -> DataFrame:
    """Broadcast lookup per norm key: lines, last/first norm, last line ordinal."""
    return broadcast_bounded(
        norm_key_summary(norms).select(
            F.col("boq_file").alias("l_file"),
            F.col("n_item").alias("l_item"),
            F.col("n_rsrc").alias("l_rsrc"),
            "lines", "last_norm", "first_norm", "last_norm_ord",
        ),
        size=norm_bound(norms, norm_size),
    )


def _line_lookup(norms: DataFrame, norm_size: Size | None) -> DataFrame:
    return broadcast_bounded(
        norms.select(
            F.col("boq_file").alias("l_file"),
            F.col("n_item").alias("l_item"),
            F.col("n_rsrc").alias("l_rsrc"),
            "norm_ord",
            F.col("n_norm").alias("norm"),
        ),
        size=norm_bound(norms, norm_size),
    )


def equipment_units_report(rows: DataFrame, norms: DataFrame, carry: tuple[str, ...] = (),
                           norm_size: Size | None = None, kind: str = NONLABOR) -> DataFrame:
    """Material rows, then every equipment row once per matching norm line with its
    calculated units.

    ``rows``: clean, deduplicated assignment rows with ``boq_file``; ``norms``: clean
    norm lines. An equipment row matching no line appears once with a null norm.
    calc_ok is true when both the norm and the budgeted material total are present
    (a material group of nothing but junk totals 0 and counts as present). Rows of
    other types are not part of the report; with ``kind`` labor, labor rows take the place
    of equipment rows. ``carry`` names extra row columns to keep
    at the end (for example proj_id and data_date for trends).

    The type filters reach below the removal of copies, so material and equipment
    rows are deduplicated by disjoint shuffles; the material branch feeds both the
    totals and the output through one reused exchange, and only equipment rows
    cross the totals join.
    """
    base = ["row_ord", "source_file", "task_key", "rsrc_key", "type_clean", "item_key", *UNITS, *carry]
    material = rows.filter(_is(MATERIAL))
    equipment = rows.filter(_is(kind)).select(*base, "boq_file")
    joined = attach_material_totals(equipment, material_totals(material))
    joined = joined.join(_line_lookup(norms, norm_size), null_safe_keys(_NORM_JOIN), "left")
    eq = joined.select(
        *base,
        F.col("norm_ord").cast("bigint").alias("norm_ord"),
        *(F.col(f"mat_{u}") for u in UNITS),
        F.col("norm"),
        *((F.col(f"mat_{u}") * F.col("norm")).alias(f"calc_{u}") for u in UNITS),
        (F.col("norm").isNotNull() & F.col("mat_budgeted").isNotNull()).alias("calc_ok"),
    )
    mat = material.select(
        *base,
        F.lit(None).cast("bigint").alias("norm_ord"),
        *(F.lit(None).cast("double").alias(f"mat_{u}") for u in UNITS),
        F.lit(None).cast("double").alias("norm"),
        *(F.lit(None).cast("double").alias(f"calc_{u}") for u in UNITS),
        F.lit(None).cast("boolean").alias("calc_ok"),
    )
    return mat.unionByName(eq).select(
        "row_ord",
        "norm_ord",
        "source_file",
        F.col("task_key").alias("task_id"),
        F.col("rsrc_key").alias("rsrc_id"),
        F.col("type_clean").alias("rsrc_type"),
        F.col("item_key").alias("boq_item"),
        *(F.col(u).alias(f"{u}_units") for u in UNITS),
        *(F.col(f"mat_{u}").cast("double") for u in UNITS),
        F.col("norm").cast("double"),
        *(F.col(f"calc_{u}").cast("double") for u in UNITS),
        "calc_ok",
        *carry,
    )


def equipment_norm_matches(rows: DataFrame, norms: DataFrame, norm_size: Size | None = None) -> DataFrame:
    """Equipment rows with the line count and norms of their norm key (0 lines if none)."""
    eq = rows.filter(_is(NONLABOR))
    joined = eq.join(key_lookup(norms, norm_size), null_safe_keys(_NORM_JOIN), "left")
    return joined.withColumn("lines", F.coalesce("lines", F.lit(0))).drop("l_file", "l_item", "l_rsrc")


def ambiguous_runs(rows: DataFrame, norms: DataFrame, norm_size: Size | None = None) -> DataFrame:
    """Equipment rows matching two or more norm lines; their runs cannot be recalculated
    in place, since replacing units needs exactly one norm per row.

    Whether a run is ambiguous does not depend on delivery copies, so ``rows`` may be
    the raw rows with keys (no deduplication shuffle). Returns source_file, the
    offending row_ord, its keys and line count.
    """
    return equipment_norm_matches(rows, norms, norm_size).filter(F.col("lines") >= 2).select(
        "source_file", "row_ord", "task_key", "rsrc_key", "item_key", "lines"
    )


def recalculated_equipment(rows: DataFrame, norms: DataFrame, norm_col: str = "last_norm",
                           norm_size: Size | None = None) -> DataFrame:
    """Equipment rows with units = material total x the key's norm (null if either is
    missing), the exported units kept as old_budgeted/old_actual/old_remaining."""
    totals = material_totals(rows.filter(_is(MATERIAL)))
    joined = attach_material_totals(rows.filter(_is(NONLABOR)), totals)
    eq = joined.join(key_lookup(norms, norm_size), null_safe_keys(_NORM_JOIN), "left")
    eq = eq.withColumn("lines", F.coalesce("lines", F.lit(0))).drop("l_file", "l_item", "l_rsrc")
    return eq.withColumns(
        {
            **{f"old_{u}": F.col(u) for u in UNITS},
            **{u: F.col(f"mat_{u}") * F.col(norm_col) for u in UNITS},
        }
    )


def drop_ambiguous_runs(assignments: DataFrame, keyed: DataFrame, norms: DataFrame,
                        runs_bound: DataFrame, norm_size: Size | None = None) -> DataFrame:
    """Raw assignment rows of runs without an ambiguous equipment row.

    ``keyed``: the same rows with clean keys and norm sets (copies may remain; they
    cannot change whether a run is ambiguous). Applied before copies are removed,
    so rejected runs never reach the deduplication shuffle. ``runs_bound`` (the
    export listing) bounds the broadcast list of rejected runs.
    """
    rejected = ambiguous_runs(keyed, norms, norm_size).select(F.col("source_file").alias("r_file")).distinct()
    rejected = broadcast_bounded(rejected, bound=runs_bound)
    return assignments.join(rejected, F.col("source_file") == F.col("r_file"), "left_anti")


ASSIGNMENT_COLUMNS = (
    "row_ord", "source_file", "sheet_row", "proj_id", "data_date", "loaded_at",
    "task_id", "rsrc_id", "TASK__status_code", "role_id", "acct_id", "rsrc_type",
    "rsrc__rsrc_name", "target_cost", "act_cost", "remain_cost", "target_qty",
    "act_qty", "remain_qty", "user_field_130", "user_field_131", "delete_record_flag",
)
_RECLEANED = ("task_id", "rsrc_id", "rsrc_type", "user_field_130", "target_qty", "act_qty", "remain_qty")


def recalculate_nonlabor(rows: DataFrame, norms: DataFrame, runs_bound: DataFrame | None = None,
                         norm_size: Size | None = None, rejected: DataFrame | None = None,
                         runs_checked: bool = False) -> DataFrame:
    """Replace the units of every equipment row with material totals times its norm.

    One row per assignment row, export column names. Equipment rows get the product
    even where it is missing (a failed lookup erases the old value). Other rows keep
    their parsed numbers. Keys and type are output clean. Runs with an equipment row
    matching several norm lines are rejected: none of their rows are returned.
    ``rejected`` may give the runs to leave out (see ``ambiguous_runs``); by default
    they are found from ``rows``. ``runs_bound`` (e.g. the export listing) bounds the
    number of runs so the rejected list can be broadcast. ``runs_checked`` says the
    caller has already removed the rejected runs (best done before copies are
    removed, see ``drop_ambiguous_runs``).
    """
    kept = rows
    if not runs_checked:
        if rejected is None:
            rejected = ambiguous_runs(rows, norms, norm_size)
        rejected = rejected.select(F.col("source_file").alias("r_file")).distinct()
        if runs_bound is not None:
            rejected = broadcast_bounded(rejected, bound=runs_bound)
        kept = rows.join(rejected, F.col("source_file") == F.col("r_file"), "left_anti")
    # Disjoint type filters reach below the removal of copies: material, equipment
    # and other rows are deduplicated by separate shuffles, and only equipment rows
    # cross the totals join.
    material = kept.filter(_is(MATERIAL))
    equipment = kept.filter(_is(NONLABOR))
    other = kept.filter(~_is(MATERIAL) & ~_is(NONLABOR))
    eq = attach_material_totals(equipment, material_totals(material))
    eq = eq.join(key_lookup(norms, norm_size), null_safe_keys(_NORM_JOIN), "left")
    eq = eq.withColumns({u: F.col(f"mat_{u}") * F.col("last_norm") for u in UNITS})

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(c) for c in ASSIGNMENT_COLUMNS if c not in _RECLEANED),
            F.col("task_key").alias("task_id"),
            F.col("rsrc_key").alias("rsrc_id"),
            F.col("type_clean").alias("rsrc_type"),
            F.col("item_key").alias("user_field_130"),
            F.col("budgeted").cast("double").alias("target_qty"),
            F.col("actual").cast("double").alias("act_qty"),
            F.col("remaining").cast("double").alias("remain_qty"),
        ).select(*ASSIGNMENT_COLUMNS)

    return shape(material).unionByName(shape(other)).unionByName(shape(eq))
