"""Learned estimates: remaining equipment units where the norm formula cannot
give them, and anomaly scores for review before recalculation.

Both are fitted with distributed aggregations (sums, approximate medians), never by
collecting rows: each model is a small table of per-group statistics joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normcraft.operators import quantities
from normcraft.operators.joins import broadcast_bounded, null_safe_keys
from normcraft.operators.clean import TOTALS_COLUMNS
from normcraft.plans.common import clean_rows, load, norms
from normcraft.sources.storage import materialize

# Levels of a fit, most specific first: name and grouping columns.
FIT_LEVELS = (("item_resource", ("boq_file", "item_key", "rsrc_key")), ("resource", ("rsrc_key",)), ("overall", ()))


def _attach(rows: DataFrame, stats: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
    """Join the per-group struct column ``name``; a missing key matches a missing key."""
    if not keys:
        return rows.join(F.broadcast(stats), F.lit(True), "left")  # statistics of everything: one row
    renamed = stats.select(*(F.col(k).alias(f"_{name}_{k}") for k in keys), name)
    return rows.join(renamed, null_safe_keys([(k, f"_{name}_{k}") for k in keys]), "left").drop(*(f"_{name}_{k}" for k in keys))


def fit_remaining_model(known: DataFrame) -> list[DataFrame]:
    """Per level, remaining equipment units per remaining material unit and on average.

    The ratio is the least-squares slope through the origin; the average serves rows
    without remaining material to scale by. ``known`` holds rows with a usable norm only.
    """
    x, m = F.col("remaining"), F.when(F.col("mat_remaining") > 0, F.col("mat_remaining"))
    seen = known.filter(x.isNotNull())
    return [
        seen.groupBy(*keys).agg(F.struct(
            (F.sum(F.when(m.isNotNull(), x * m)) / F.sum(m * m)).alias("ratio"), F.count(m).alias("with_material"),
            F.avg(x).alias("mean"), F.count("*").alias("rows"),
        ).alias(name))
        for name, keys in FIT_LEVELS
    ]


def predict_remaining(rows: DataFrame, model: list[DataFrame]) -> DataFrame:
    """Predicted remaining units of every row, by the most specific level that can tell.

    With material known it is the fitted ratio times the remaining material, otherwise
    the average of the level; 0 if the model has seen no row at all.
    """
    for (name, keys), stats in zip(FIT_LEVELS, model):
        rows = _attach(rows, stats, keys, name)
    guesses = []
    for by_material in (True, False):
        for name, _ in FIT_LEVELS:
            level = F.col(name)
            value = level["ratio"] * F.col("mat_remaining") if by_material else level["mean"]
            seen = level["with_material"] if by_material else level["rows"]
            guesses.append(F.when(value.isNotNull(), F.struct(
                value.alias("value"), F.lit(name if by_material else f"{name}_average").alias("level"), seen.alias("seen")
            )))
    none = F.struct(F.lit(0.0).alias("value"), F.lit("none").alias("level"), F.lit(0).cast("long").alias("seen"))
    best = rows.withColumn("_best", F.coalesce(*guesses, none)).drop(*(name for name, _ in FIT_LEVELS))
    return best.select(
        "*", F.col("_best.value").alias("predicted_remaining"), F.col("_best.level").alias("model_level"),
        F.col("_best.seen").alias("observations"),
    ).drop("_best")


def predict_remaining_equipment_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted remaining units for equipment rows that have no usable norm.

    The model is fitted on the other equipment rows, so it never sees its targets.
    """
    t = load(spark, base_dir)
    rows = clean_rows(t, with_sets=True, columns=TOTALS_COLUMNS)
    eq = quantities.attach_material_totals(
        quantities.equipment_norm_matches(rows, norms(t)), quantities.material_totals(rows)
    )
    model = fit_remaining_model(eq.filter(F.col("last_norm").isNotNull()))
    return predict_remaining(eq.filter(F.col("last_norm").isNull()), model).select(
        "row_ord", "source_file",
        F.col("task_key").alias("task_id"), F.col("rsrc_key").alias("rsrc_id"), F.col("item_key").alias("boq_item"),
        "mat_remaining", F.col("remaining").alias("exported_remaining"),
        "predicted_remaining", "model_level", F.col("observations").cast("bigint"),
    )


# Modified z-score (Iglewicz and Hoaglin): 0.6745 (x - median) / MAD, or where more than
# half of the values are equal, (x - median) / (1.253314 mean deviation); above 3.5 is unusual.
MAD_SCALE, MEAN_DEVIATION_SCALE = 0.6745, 1.253314
ANOMALY_THRESHOLD = 3.5
# A group this small says little about what is usual; the next coarser one is asked.
SMALL_GROUP = 5
SCORE_LEVELS = (("pair", ("rsrc_key", "item_key")), ("resource", ("rsrc_key",)), ("all", ()))


def robust_scores(rows: DataFrame, keys: tuple[str, ...], features: list[str], name: str, accuracy: int = 10000) -> DataFrame:
    """Struct column ``name``: group size, medians and modified z-scores of the features.

    The statistics are stored, so that each is worked out once and small ones are sent to the rows.
    """
    medians = rows.groupBy(*keys).agg(F.struct(
        F.count("*").alias("rows"), *(F.percentile_approx(f, 0.5, accuracy).alias(f"med_{f}") for f in features)
    ).alias("_median"))
    rows = _attach(rows, broadcast_bounded(materialize(medians, "medians")), keys, "_median")
    off = {f: F.abs(F.col(f) - F.col("_median")[f"med_{f}"]) for f in features}
    spreads = rows.groupBy(*keys).agg(F.struct(
        *(F.percentile_approx(off[f], 0.5, accuracy).alias(f"mad_{f}") for f in features),
        *(F.avg(off[f]).alias(f"mean_{f}") for f in features),
    ).alias("_spread"))
    rows = _attach(rows, broadcast_bounded(materialize(spreads, "spreads")), keys, "_spread")

    def score(f: str) -> Column:
        mad, mean = F.col("_spread")[f"mad_{f}"], F.col("_spread")[f"mean_{f}"]
        return F.when(mad > 0, MAD_SCALE * off[f] / mad).when(mean > 0, off[f] / (MEAN_DEVIATION_SCALE * mean)).otherwise(0.0)

    return rows.withColumn(name, F.struct(
        "_median.*", *(F.coalesce(score(f), F.lit(0.0)).alias(f"z_{f}") for f in features)
    )).drop("_median", "_spread")


def anomalous_assignment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose budgeted units or unit cost are unusual for their resource and item.

    Rows of a small group are compared with all rows of their resource, and those of a
    rare resource with all rows, so every row is scored.
    """
    columns = ("row_ord", "source_file", "task_id", "rsrc_id", "user_field_130", "target_cost", "target_qty")
    rows = clean_rows(load(spark, base_dir), columns=columns).withColumn(
        "unit_cost", F.when(F.col("budgeted") > 0, F.col("target_cost") / F.col("budgeted"))
    )
    rows = materialize(rows.select("row_ord", "source_file", "task_key", "rsrc_key", "item_key", "budgeted", "unit_cost"), "scored-rows")
    for name, keys in SCORE_LEVELS:
        rows = robust_scores(rows, keys, ["budgeted", "unit_cost"], name)
    large = [F.when(F.col(name)["rows"] >= SMALL_GROUP, F.col(name)) for name, _ in SCORE_LEVELS]
    scored = rows.withColumn("s", F.coalesce(*large, F.col("all")))
    score = F.greatest("s.z_budgeted", "s.z_unit_cost")
    reason = F.when(F.col("s.z_budgeted") >= F.col("s.z_unit_cost"), "units").otherwise("unit_cost")
    return scored.filter(score > ANOMALY_THRESHOLD).select(
        "row_ord", "source_file",
        F.col("task_key").alias("task_id"), F.col("rsrc_key").alias("rsrc_id"), F.col("item_key").alias("boq_item"),
        "budgeted", "unit_cost", "s.med_budgeted", "s.med_unit_cost",
        score.alias("score"), reason.alias("reason"),
    )
