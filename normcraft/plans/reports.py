"""Reporting jobs: trends across weekly exports, rollups, approximate summaries,
audit samples and the BOQ generation previews.

Approximate jobs use mergeable sketches (HyperLogLog, quantile summaries,
Misra-Gries counters) so memory per task stays bounded however large a project or
resource class grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normcraft.functions import clean_text, type_class
from normcraft.operators import quantities
from normcraft.operators.clean import TOTALS_COLUMNS, dedupe_copies, drop_copies, with_keys, with_norm_set
from normcraft.operators.generate import activity_status
from normcraft.operators.joins import broadcast_bounded, null_safe_keys
from normcraft.operators.norms import norm_key_summary
from normcraft.plans.common import clean_rows, load, norms


def _distinct_with_null(c: str):
    """Distinct values of ``c`` counting a missing value as one more value."""
    return F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))


def material_totals_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material budget, actual and remaining units per project, data date and BOQ item."""
    rows = clean_rows(load(spark, base_dir), columns=(
        "row_ord", "proj_id", "data_date", "task_id", "user_field_130", "rsrc_type", "target_qty", "act_qty", "remain_qty",
    )).filter(F.col("type_key") == "material")
    return rows.groupBy("proj_id", "data_date", F.col("item_key").alias("boq_item")).agg(
        F.coalesce(F.sum("budgeted"), F.lit(0.0)).alias("mat_budgeted"),
        F.coalesce(F.sum("actual"), F.lit(0.0)).alias("mat_actual"),
        F.coalesce(F.sum("remaining"), F.lit(0.0)).alias("mat_remaining"),
        _distinct_with_null("task_key").cast("bigint").alias("activities"),
    )


def activity_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material progress (actual over budgeted units) per export and activity, with status."""
    rows = clean_rows(load(spark, base_dir), columns=(
        "row_ord", "source_file", "task_id", "user_field_130", "rsrc_type", "TASK__status_code", "target_qty", "act_qty", "remain_qty",
    ))
    totals = quantities.material_totals(rows).groupBy("source_file", "task_key").agg(
        F.sum("mat_budgeted").alias("budgeted"), F.sum("mat_actual").alias("actual")
    )
    status = activity_status(rows).select(
        F.col("source_file").alias("s_file"), F.col("task_key").alias("s_task"), "status"
    )
    j = totals.join(status, null_safe_keys([("source_file", "s_file"), ("task_key", "s_task")]), "left")
    return j.select(
        "source_file", F.col("task_key").alias("task_id"), "budgeted", "actual",
        F.when(F.col("budgeted") != 0, F.col("actual") / F.col("budgeted")).alias("progress"),
        "status",
    )


def cost_summary_by_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported costs per export and resource type class."""
    rows = dedupe_copies(load(spark, base_dir).assignments.select(
        "row_ord", "source_file", "rsrc_type", "target_cost", "act_cost", "remain_cost"))
    return rows.groupBy("source_file", type_class("rsrc_type").alias("type_class")).agg(
        F.sum("target_cost").alias("target_cost"),
        F.sum("act_cost").alias("act_cost"),
        F.sum("remain_cost").alias("remain_cost"),
        F.count("*").alias("rows"),
        F.count_if(F.col("target_cost").isNull()).alias("null_cost_rows"),
    )


def resource_load_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remaining units per resource and data date across all projects."""
    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "proj_id", "data_date", "rsrc_id", "remain_qty"))
    return rows.groupBy("data_date", F.col("rsrc_key").alias("rsrc_id")).agg(
        F.coalesce(F.sum("remaining"), F.lit(0.0)).alias("remaining"),
        F.countDistinct("proj_id").alias("projects"),
    )


def top_resources_by_rows(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k resources on most rows, ties by resource id, with their share of all rows."""
    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "rsrc_id")).filter(F.col("rsrc_key").isNotNull())
    counts = rows.groupBy(F.col("rsrc_key").alias("rsrc_id")).agg(F.count("*").alias("rows"))
    total = rows.select(F.count("*")).scalar()
    top = counts.orderBy(F.desc("rows"), F.asc("rsrc_id")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("rsrc_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "rsrc_id", "rows",
        (F.col("rows") / total).alias("share"),
    )


def approx_distinct_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct resources and activities per project (HLL, exact when small)."""
    rows = load(spark, base_dir).assignments.select(
        "proj_id", clean_text("rsrc_id").alias("r"), clean_text("task_id").alias("t")
    )
    return rows.groupBy("proj_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("r", 14)).alias("resources"),
        F.hll_sketch_estimate(F.hll_sketch_agg("t", 14)).alias("activities"),
    )


def approx_quantity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of budgeted units per type class."""
    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "rsrc_type", "target_qty")).filter(F.col("budgeted").isNotNull())
    q = F.percentile_approx("budgeted", [0.5, 0.9], 10000)
    return rows.groupBy(type_class("type_clean").alias("type_class")).agg(
        F.count("*").alias("n"), q.alias("q")
    ).select("type_class", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# Items the frequency sketch keeps; its error is below 1/10,000 of all rows.
HEAVY_TRACKED = 50_000


def approx_heavy_resources(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Resources on at least ``share`` of stored rows, found with a frequency sketch.

    Estimates are off by far less than a twentieth of the share, so a limit that much
    below it finds every such resource and none with under nine tenths of the share.
    """
    rows = load(spark, base_dir).assignments.select(clean_text("rsrc_id").alias("r")).filter(F.col("r").isNotNull())
    most = int(1 / (0.9 * share)) + 1  # no more resources can pass the limit
    found = rows.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(r, {most}, {HEAVY_TRACKED})").alias("top"))
    return found.select("n", F.inline("top").alias("rsrc_id", "est_rows")).filter(
        F.col("est_rows") >= 0.95 * share * F.col("n")
    ).select("rsrc_id", F.col("est_rows").cast("bigint"))


def stratified_sample_rows(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of each export's rows, reproducible from row_ord and seed.

    A row is kept when a hash of (row_ord, seed) falls below the fraction; an export
    that keeps nothing contributes its lowest-hash row, so every export is audited.
    """
    rows = dedupe_copies(load(spark, base_dir).assignments.select("row_ord", "source_file"))
    u = (F.pmod(F.xxhash64(F.col("row_ord"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    scored = rows.withColumn("u", u)
    kept = scored.filter(F.col("u") < fraction).select("row_ord", "source_file")
    fallback = scored.groupBy("source_file").agg(
        F.min(F.struct("u", "row_ord")).alias("m"), F.count_if(F.col("u") < fraction).alias("kept")
    ).filter(F.col("kept") == 0).select(F.col("m.row_ord").alias("row_ord"), "source_file")
    return kept.unionByName(fallback)


def equipment_units_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calculated equipment units per project and weekly data date, with the prior week."""
    t = load(spark, base_dir)
    report = quantities.equipment_units_report(
        clean_rows(t, with_sets=True, columns=(*TOTALS_COLUMNS, "data_date")), norms(t), carry=("proj_id", "data_date"))
    eq = report.filter(F.col("calc_ok").isNotNull())
    per = eq.groupBy("proj_id", "data_date").agg(
        F.sum("calc_budgeted").alias("calc_budgeted"),
        F.sum("calc_actual").alias("calc_actual"),
        F.sum("calc_remaining").alias("calc_remaining"),
        F.count_if(F.col("calc_ok")).alias("ok_rows"),
    )
    w = Window.partitionBy("proj_id").orderBy("data_date")
    return per.withColumn("prior_budgeted", F.lag("calc_budgeted").over(w))


def norm_revision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equipment budget per export with repeated norm keys resolved to the first vs last line."""
    t = load(spark, base_dir)
    rows = clean_rows(t, with_sets=True, columns=TOTALS_COLUMNS)
    nm = norms(t)
    repeated_sets = broadcast_bounded(
        norm_key_summary(nm).filter(F.col("lines") >= 2).select(F.col("boq_file").alias("rep_file")).distinct()
    )
    rows = rows.join(repeated_sets, F.col("boq_file") == F.col("rep_file"), "left_semi")
    eq = quantities.attach_material_totals(
        quantities.equipment_norm_matches(rows, nm), quantities.material_totals(rows)
    )
    files = rows.select(F.col("source_file").alias("f_file")).distinct()
    per = eq.groupBy("source_file").agg(
        F.count_if(F.col("lines") >= 2).alias("affected_rows"),
        F.coalesce(F.sum(F.col("mat_budgeted") * F.col("first_norm")), F.lit(0.0)).alias("first_budget"),
        F.coalesce(F.sum(F.col("mat_budgeted") * F.col("last_norm")), F.lit(0.0)).alias("last_budget"),
    )
    j = files.join(per, F.col("f_file") == F.col("source_file"), "left")
    return j.select(
        F.col("f_file").alias("source_file"),
        F.coalesce("affected_rows", F.lit(0)).cast("bigint").alias("affected_rows"),
        F.coalesce("first_budget", F.lit(0.0)).alias("first_budget"),
        F.coalesce("last_budget", F.lit(0.0)).alias("last_budget"),
    )


def _lines_per_item(nm: DataFrame) -> DataFrame:
    return broadcast_bounded(
        nm.groupBy("boq_file", "n_item").agg(F.count("*").alias("k")).select(
            F.col("boq_file").alias("c_file"), F.col("n_item").alias("c_item"), "k"
        )
    )


def generation_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export: rows BOQ generation would add, those duplicating assigned resources,
    and the largest fan-out of one row."""
    t = load(spark, base_dir)
    rows = with_keys(drop_copies(t.assignments, ("row_ord", "source_file", "proj_id", "task_id", "rsrc_id", "user_field_130")))
    rows = with_norm_set(rows, t.projects, t.size("projects"))
    nm = norms(t)
    per_group = rows.groupBy("source_file", "boq_file", "task_key", "item_key").agg(F.count("*").alias("n"))
    per_group = per_group.join(
        _lines_per_item(nm), null_safe_keys([("boq_file", "c_file"), ("item_key", "c_item")]), "left"
    ).withColumn("k", F.coalesce("k", F.lit(0)))
    present = rows.select("source_file", "boq_file", "task_key", "item_key", "rsrc_key").distinct()
    lines = broadcast_bounded(nm.select(
        F.col("boq_file").alias("l_file"), F.col("n_item").alias("l_item"), F.col("n_rsrc").alias("l_rsrc")))
    assigned = present.join(
        lines, null_safe_keys([("boq_file", "l_file"), ("item_key", "l_item"), ("rsrc_key", "l_rsrc")]), "inner"
    ).groupBy(
        F.col("source_file").alias("a_file"), F.col("task_key").alias("a_task"), F.col("item_key").alias("a_item")
    ).agg(F.count("*").alias("m"))
    g = per_group.join(
        assigned, null_safe_keys([("source_file", "a_file"), ("task_key", "a_task"), ("item_key", "a_item")]), "left"
    )
    return g.groupBy("source_file").agg(
        F.sum("n").alias("existing_rows"),
        F.sum(F.col("n") * F.col("k")).alias("generated_rows"),
        F.sum(F.col("n") * F.coalesce(F.col("m"), F.lit(0))).alias("already_assigned"),
        F.max("k").cast("bigint").alias("max_per_row"),
    )


def rerun_generation_growth(spark: SparkSession, base_dir: str, rounds: int = 3) -> DataFrame:
    """Row count of each export after typed generation is applied 1..rounds times.

    Generated rows keep the item of their source row, so each round multiplies the
    rows of an item with k norm lines by (1 + k): after r rounds an export has
    sum over items of n_item * (1 + k_item)^r rows. The counts follow from the
    per-item row counts without materialising the exponential output.
    """
    from normcraft.operators.generate import accepted_runs

    t = load(spark, base_dir)
    rows = accepted_runs(
        clean_rows(t, with_sets=True, columns=("row_ord", "source_file", "proj_id", "user_field_130")), norms(t))
    per_item = rows.groupBy("source_file", "boq_file", "item_key").agg(F.count("*").alias("n"))
    per_item = per_item.join(
        _lines_per_item(norms(t)), null_safe_keys([("boq_file", "c_file"), ("item_key", "c_item")]), "left"
    ).withColumn("k", F.coalesce("k", F.lit(0)).cast("double"))
    rnd = F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round")
    grown = per_item.select("source_file", "n", "k", rnd)
    return grown.groupBy("source_file", "round").agg(
        F.sum(F.col("n") * F.pow(F.lit(1.0) + F.col("k"), F.col("round"))).cast("bigint").alias("rows_after")
    ).select("source_file", F.col("round").cast("int"), "rows_after")


def calibrate_norms_from_actuals(spark: SparkSession, base_dir: str, min_observations: int = 3) -> DataFrame:
    """Least-squares norm per (set, item, resource) from actual labor/equipment units
    against the actual material total of their activity and item."""
    t = load(spark, base_dir)
    rows = clean_rows(t, with_sets=True, columns=TOTALS_COLUMNS)
    nm = norms(t)
    calc = rows.filter(F.col("type_key").isin("labor", "nonlabor"))
    obs = quantities.attach_material_totals(calc, quantities.material_totals(rows)).filter(
        F.col("actual").isNotNull() & F.col("mat_actual").isNotNull() & (F.col("mat_actual") > 0)
    )
    fit = obs.groupBy("boq_file", "item_key", "rsrc_key").agg(
        F.count("*").alias("observations"),
        (F.sum(F.col("actual") * F.col("mat_actual")) / F.sum(F.col("mat_actual") * F.col("mat_actual"))).alias("fitted_norm"),
    ).filter(F.col("observations") >= min_observations)
    current = broadcast_bounded(norm_key_summary(nm).select(
        F.col("boq_file").alias("e_file"), F.col("n_item").alias("e_item"), F.col("n_rsrc").alias("e_rsrc"),
        F.col("last_norm").alias("current_norm")))
    j = fit.join(current, null_safe_keys([("boq_file", "e_file"), ("item_key", "e_item"), ("rsrc_key", "e_rsrc")]), "left")
    return j.select(
        "boq_file", F.col("item_key").alias("boq_item"), F.col("rsrc_key").alias("rsrc_id"),
        "observations", "fitted_norm", "current_norm",
    )


def activity_item_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work packages: activities of an export connected through shared BOQ items."""
    from normcraft.operators.graph import activity_components

    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "source_file", "task_id", "user_field_130")).filter(F.col("task_key").isNotNull())
    activities = rows.select("source_file", F.col("task_key").alias("task")).distinct()
    edges = rows.filter(F.col("item_key").isNotNull()).select(
        "source_file", F.col("task_key").alias("task"), F.col("item_key").alias("item")
    ).distinct()
    comps = activity_components(edges, activities)
    return comps.select("source_file", F.col("task").alias("task_id"), "group_id", "group_size")
