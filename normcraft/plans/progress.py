"""Progress jobs: the pace of material, what remaining work will cost and how the units
spent on it compare with the norms.

Each job first sums rows per export and key; exports are compared and norms looked up on
those sums, so neither a hot activity nor a hot resource moves as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normcraft.functions.numbers import exact_sum, total
from normcraft.functions.text import LABOR, MATERIAL, NONLABOR
from normcraft.operators.clean import with_norm_set
from normcraft.operators.joins import broadcast_bounded, null_safe_keys
from normcraft.operators.quantities import key_lookup
from normcraft.operators.snapshots import export_sequence
from normcraft.plans.common import clean_rows, load, norm_size, norms

NEGLIGIBLE = 1e-6  # growth below this share of the later value is rounding, not progress
_DAY_MICROS = 86_400e6


def _days(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(_DAY_MICROS)


def _growth(before: str, after: str) -> Column:
    grown = F.col(after) - F.col(before)
    return F.when(F.abs(grown) < NEGLIGIBLE * F.abs(F.col(after)), 0.0).otherwise(grown)


def cost_to_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of the labor and equipment that the norms call for on each export's remaining material.

    Units are priced at what the resource was budgeted at per unit over all exports; a
    resource never budgeted with both a cost and units has no price and no cost. The cost
    that the export itself states for the resource stands next to it.
    """
    t = load(spark, base_dir)
    rows = clean_rows(t, columns=(
        "row_ord", "source_file", "proj_id", "rsrc_id", "rsrc_type", "user_field_130", "target_cost", "remain_cost",
        "target_qty", "remain_qty",
    ))
    material = rows.filter(F.col("type_key") == MATERIAL).groupBy("source_file", "proj_id", "item_key").agg(
        exact_sum("remaining").alias("remaining"))
    called_for = with_norm_set(material, t.projects, t.size("projects")).join(
        key_lookup(norms(t), norm_size(t)), null_safe_keys([("boq_file", "l_file"), ("item_key", "l_item")])
    ).groupBy("source_file", F.col("l_rsrc").alias("rsrc_id")).agg(
        exact_sum(total("remaining") * F.col("last_norm")).alias("units"))

    priced = (F.col("budgeted") > 0) & F.col("target_cost").isNotNull()
    stated = rows.filter(F.col("type_key").isin(LABOR, NONLABOR)).groupBy("source_file", "rsrc_key").agg(
        exact_sum("remain_cost").alias("remain_cost"),
        exact_sum(F.when(priced, F.col("target_cost"))).alias("target_cost"),
        exact_sum(F.when(priced, F.col("budgeted"))).alias("budgeted"),
    )
    prices = stated.groupBy(F.col("rsrc_key").alias("p_rsrc")).agg(
        exact_sum(total("target_cost")).alias("cost"), exact_sum(total("budgeted")).alias("units")
    ).select("p_rsrc", (total("cost") / F.nullif(total("units"), F.lit(0.0))).alias("unit_cost"))
    exported = stated.select(
        F.col("source_file").alias("e_file"), F.col("rsrc_key").alias("e_rsrc"), total("remain_cost").alias("exported_cost"))

    return (
        called_for.select("source_file", "rsrc_id", total("units").alias("units"))
        .join(prices, null_safe_keys([("rsrc_id", "p_rsrc")]), "left")
        .join(exported, null_safe_keys([("source_file", "e_file"), ("rsrc_id", "e_rsrc")]), "left")
        .select(
            "source_file", "rsrc_id", "units", "unit_cost", (F.col("units") * F.col("unit_cost")).alias("cost"),
            F.coalesce("exported_cost", F.lit(0.0)).alias("exported_cost"),
        )
    )


def forecast_item_finish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days until each BOQ item is finished at its pace so far, next to the days left in the plan.

    Covers the items with material in a project's latest exports. The pace is the growth of
    the placed quantity from the item's first data date to the last; an item that does not
    grow has no finish.
    """
    t = load(spark, base_dir)
    rows = clean_rows(t, columns=("row_ord", "proj_id", "data_date", "rsrc_type", "user_field_130", "act_qty", "remain_qty"))
    dated = rows.filter(F.col("type_key") == MATERIAL).groupBy("proj_id", "data_date", "item_key").agg(
        exact_sum("actual").alias("actual"), exact_sum("remaining").alias("remaining"))
    items = dated.select("proj_id", "data_date", "item_key", total("actual").alias("actual"), total("remaining").alias("remaining")
    ).groupBy("proj_id", "item_key").agg(
        F.min("data_date").alias("first_date"), F.max("data_date").alias("data_date"),
        F.min_by("actual", "data_date").alias("first_actual"), F.max_by("actual", "data_date").alias("last_actual"),
        F.max_by("remaining", "data_date").alias("remaining"),
    )
    last = t.assignments.groupBy(F.col("proj_id").alias("l_proj")).agg(F.max("data_date").alias("last_date"))
    plans = t.projects.select(F.col("proj_id").alias("l_proj"), "plan_finish")
    projects = broadcast_bounded(last.join(plans, "l_proj", "left"), size=t.size("projects"))

    pace = F.greatest(_growth("first_actual", "last_actual"), F.lit(0.0)) / F.nullif(_days("first_date", "data_date"), F.lit(0.0))
    current = items.join(projects, (F.col("proj_id") == F.col("l_proj")) & (F.col("data_date") == F.col("last_date")))
    return current.withColumn("pace", pace).select(
        "proj_id", F.col("item_key").alias("boq_item"), "data_date", "remaining", "pace",
        F.when(F.col("remaining") <= 0, 0.0).otherwise(F.col("remaining") / F.nullif("pace", F.lit(0.0))).alias("days_left"),
        _days("data_date", "plan_finish").alias("days_planned"),
    )


def productivity_between_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of each resource spent between consecutive exports over the units the norms allow.

    A factor above 1 means that more was spent than the material placed meanwhile allows.
    Only work whose units, material and norm are known in both exports counts.
    """
    t = load(spark, base_dir)
    rows = clean_rows(t, columns=(
        "row_ord", "source_file", "proj_id", "task_id", "rsrc_id", "rsrc_type", "user_field_130", "act_qty"))

    def known(kinds: tuple[str, ...], *keys: str) -> DataFrame:
        """Actual units per export and key, where every row of the key has a number."""
        sums = rows.filter(F.col("type_key").isin(*kinds)).groupBy("source_file", "proj_id", *keys).agg(
            exact_sum("actual").alias("units"), F.count_if(F.col("actual").isNull()).alias("unknown"))
        return sums.filter("unknown = 0").withColumn("units", total("units")).drop("unknown")

    placed = known((MATERIAL,), "task_key", "item_key").select(
        F.col("source_file").alias("m_file"), F.col("task_key").alias("m_task"), F.col("item_key").alias("m_item"),
        F.col("units").alias("placed"))
    spent = known((LABOR, NONLABOR), "task_key", "item_key", "rsrc_key").withColumnRenamed("units", "spent")
    work = with_norm_set(spent, t.projects, t.size("projects")).join(
        key_lookup(norms(t), norm_size(t)).filter("last_norm is not null"),
        null_safe_keys([("boq_file", "l_file"), ("item_key", "l_item"), ("rsrc_key", "l_rsrc")]),
    ).join(placed, null_safe_keys([("source_file", "m_file"), ("task_key", "m_task"), ("item_key", "m_item")]))

    exports = export_sequence(t.assignments).select(F.col("source_file").alias("s_file"), "prev_file", "export_no")
    numbered = work.join(broadcast_bounded(exports, bound=t.export_files), F.col("source_file") == F.col("s_file")).select(
        "proj_id", "task_key", "item_key", "rsrc_key", "export_no", "prev_file", "source_file", "spent",
        (F.col("placed") * F.col("last_norm")).alias("allowed"))
    # One row per export in each window, so even a long project's windows stay small.
    earlier = Window.partitionBy("proj_id", "task_key", "item_key", "rsrc_key").orderBy("export_no")
    both = numbered.withColumns({
        f"{c}_before": F.lag(c).over(earlier) for c in ("export_no", "spent", "allowed")
    }).filter("export_no_before = export_no - 1")
    sums = both.groupBy(F.col("prev_file").alias("before_file"), F.col("source_file").alias("after_file"),
                        F.col("rsrc_key").alias("rsrc_id")).agg(
        F.count("*").alias("combinations"),
        exact_sum("spent_before").alias("spent_before"), exact_sum("spent").alias("spent_after"),
        exact_sum("allowed_before").alias("allowed_before"), exact_sum("allowed").alias("allowed_after"),
    )
    measures = ("spent_before", "spent_after", "allowed_before", "allowed_after")
    growth = _growth("spent_before", "spent_after") / F.nullif(_growth("allowed_before", "allowed_after"), F.lit(0.0))
    return sums.withColumns({m: total(m) for m in measures}).select(
        "before_file", "after_file", "rsrc_id", "combinations", *measures, growth.alias("factor"))
