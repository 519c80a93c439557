"""Norm-set jobs: validation, repeated keys, effective norms, usage and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normcraft.functions import clean_text, fold_type, parse_number
from normcraft.operators import norms as N
from normcraft.operators.joins import broadcast_bounded, null_safe_keys
from normcraft.operators.validate import TYPED_NORM_COLUMNS, require_landed
from normcraft.plans.common import clean_rows, load, norms
from normcraft.sources import tables


def invalid_norm_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Norm lines whose type is neither Labor nor Nonlabor (blocks typed generation)."""
    return N.invalid_norm_types(norms(load(spark, base_dir)))


def duplicate_norm_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(set, item, resource) keys listed more than once, with the winning norm."""
    return N.duplicate_norm_keys(norms(load(spark, base_dir)))


def effective_norms(spark: SparkSession, base_dir: str) -> DataFrame:
    """One norm per (set, item, resource): the line latest in the sheet."""
    return N.effective_norms(norms(load(spark, base_dir)))


def ingest_boq_norms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, cleaned norm lines with per-line validation flags."""
    t = load(spark, base_dir)
    require_landed(spark, base_dir, "boq_norms", TYPED_NORM_COLUMNS)
    nm = norms(t)
    counts = N.norm_key_summary(nm).select(
        F.col("boq_file").alias("k_file"), F.col("n_item").alias("k_item"), F.col("n_rsrc").alias("k_rsrc"),
        F.col("lines").alias("key_lines"),
    )
    j = nm.join(counts, null_safe_keys([("boq_file", "k_file"), ("n_item", "k_item"), ("n_rsrc", "k_rsrc")]), "left")
    return j.select(
        "norm_ord", "boq_file",
        F.col("n_item").alias("boq_item"),
        F.col("n_rsrc").alias("boq_rsrc_id"),
        F.col("n_type").alias("rsrc_type"),
        F.col("n_norm").alias("norm"),
        N.type_is_valid().alias("type_ok"),
        F.col("n_norm").isNotNull().alias("norm_ok"),
        "key_lines",
    )


def norm_set_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade each norm set: invalid types, junk norms, repeated keys, blank items, users."""
    t = load(spark, base_dir)
    nm = norms(t)
    per_line = nm.groupBy("boq_file").agg(
        F.count("*").alias("lines"),
        F.count_if(~N.type_is_valid()).alias("invalid_types"),
        F.count_if(F.col("n_norm").isNull()).alias("junk_norms"),
        F.count_if(F.coalesce(F.col("n_item"), F.lit("")) == "").alias("blank_items"),
    )
    repeated = (
        N.norm_key_summary(nm).filter(F.col("lines") >= 2)
        .groupBy(F.col("boq_file").alias("r_file")).agg(F.count("*").alias("repeated_keys"))
    )
    users = t.projects.groupBy(F.col("boq_file").alias("u_file")).agg(F.count("*").alias("projects"))
    out = per_line.join(repeated, F.col("boq_file") == F.col("r_file"), "left").join(
        users, F.col("boq_file") == F.col("u_file"), "left"
    )
    return out.select(
        "boq_file", "lines", "invalid_types", "junk_norms",
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        "blank_items",
        F.coalesce("projects", F.lit(0)).cast("bigint").alias("projects"),
        (F.col("invalid_types") == 0).alias("typed_generation_ok"),
    )


def norm_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many labor/equipment rows, and in how many exports, each norm line serves."""
    t = load(spark, base_dir)
    columns = ("row_ord", "source_file", "proj_id", "rsrc_id", "rsrc_type", "user_field_130")
    rows = clean_rows(t, with_sets=True, columns=columns).filter(F.col("type_key").isin("labor", "nonlabor"))
    used = rows.groupBy("boq_file", "item_key", "rsrc_key").agg(
        F.count("*").alias("matched_rows"),
        F.countDistinct("source_file").alias("matched_files"),
    )
    nm = norms(t)
    j = nm.join(
        used.withColumnRenamed("boq_file", "u_file"),
        null_safe_keys([("boq_file", "u_file"), ("n_item", "item_key"), ("n_rsrc", "rsrc_key")]),
        "left",
    )
    return j.select(
        "norm_ord", "boq_file",
        F.col("n_item").alias("boq_item"),
        F.col("n_rsrc").alias("rsrc_id"),
        F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce("matched_files", F.lit(0)).cast("bigint").alias("matched_files"),
    )


def orphan_boq_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """BOQ items used in an export but absent from its project's norm set."""
    t = load(spark, base_dir)
    columns = ("row_ord", "source_file", "proj_id", "rsrc_type", "user_field_130")
    rows = clean_rows(t, with_sets=True, columns=columns).filter(F.col("item_key").isNotNull())
    items = broadcast_bounded(
        norms(t).select(F.col("boq_file").alias("i_file"), F.col("n_item").alias("i_item")).distinct()
    )
    orphans = rows.join(
        items, (F.col("boq_file") == F.col("i_file")) & (F.col("item_key") == F.col("i_item")), "left_anti"
    )
    return orphans.groupBy("source_file", F.col("item_key").alias("boq_item")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("type_key") == "material").alias("material_rows"),
    )


def type_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw spelling of resource types, its folded form and whether it is known."""
    t = load(spark, base_dir)
    a = (
        t.assignments.select("row_ord", "rsrc_type").distinct()
        .groupBy(F.col("rsrc_type").alias("raw_type")).agg(F.count("*").alias("rows"))
        .withColumn("source_table", F.lit("assignments"))
        .withColumn("known", F.coalesce(fold_type("raw_type").isin("material", "labor", "nonlabor"), F.lit(False)))
    )
    b = (
        t.boq_norms.groupBy(F.col("boq_rsrc_type").alias("raw_type")).agg(F.count("*").alias("rows"))
        .withColumn("source_table", F.lit("boq_norms"))
        .withColumn("known", F.coalesce(fold_type("raw_type").isin("labor", "nonlabor"), F.lit(False)))
    )
    return a.unionByName(b).select(
        "source_table", "raw_type", fold_type("raw_type").alias("folded"), "known", "rows"
    )




def merge_effective_norms(spark: SparkSession, base_dir: str, table_path: str) -> None:
    """Merge the effective norms into a stored table keyed by (set, item, resource).

    For each key the line latest in its sheet (highest norm_ord) wins, whether it is
    already stored or new, so rerunning with the same norm sets changes nothing. Read the
    table with ``sources.versions.read_table``.
    """
    from pyspark.sql import Window

    from normcraft.sources.versions import read_table, replace_table, table_exists

    new = effective_norms(spark, base_dir)
    merged = new
    if table_exists(spark, table_path):
        merged = read_table(spark, table_path).select(*new.columns).unionByName(new)
    w = Window.partitionBy("boq_file", "boq_item", "rsrc_id").orderBy(F.desc("norm_ord"))
    merged = merged.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    replace_table(spark, merged, table_path, partition_by=("boq_file",))


def land_boq_norms(spark: SparkSession, base_dir: str, table_path: str) -> None:
    """Write the cleaned, validated norm lines as a table partitioned by norm set
    (overwritten whole, so a rerun gives the same table)."""
    ingest_boq_norms(spark, base_dir).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("boq_file").parquet(table_path)


def norm_set_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Norms added, removed and revised between successive versions of each project's norm set.

    The last line of an item and resource decides a version's norm. Both versions of a
    pair are counted into one aggregate, so each version's lines are shuffled once as
    earlier and once as later side, whatever the number of changes.
    """
    from pyspark.sql import Window

    lines = spark.read.parquet(tables.table_path(base_dir, "project_norms"))
    in_force = lines.groupBy(
        "proj_id", "version", clean_text("boq_item").alias("boq_item"), clean_text("boq_rsrc_id").alias("rsrc_id")
    ).agg(F.max_by(parse_number("norm"), "line_ord").alias("norm"))
    order = Window.partitionBy("proj_id").orderBy("version")
    versions = lines.select("proj_id", "version").distinct().select(
        "proj_id", F.lag("version").over(order).alias("before_version"), F.col("version").alias("after_version")
    ).filter("before_version is not null")

    def side(name: str) -> DataFrame:
        return in_force.join(versions.withColumn("version", F.col(f"{name}_version")), ["proj_id", "version"]).withColumn(
            "later", F.lit(name == "after"))

    compared = side("before").unionByName(side("after")).groupBy(
        "proj_id", "before_version", "after_version", "boq_item", "rsrc_id"
    ).agg(
        F.count_if(~F.col("later")).alias("in_before"), F.count_if("later").alias("in_after"),
        F.max(F.when(~F.col("later"), F.col("norm"))).alias("before_norm"),
        F.max(F.when(F.col("later"), F.col("norm"))).alias("after_norm"),
    )
    change = (
        F.when(F.col("in_before") == 0, "added").when(F.col("in_after") == 0, "removed")
        .when(~F.col("before_norm").eqNullSafe(F.col("after_norm")), "revised")
    )
    return compared.withColumn("change", change).filter("change is not null").select(
        "proj_id", "before_version", "after_version", "boq_item", "rsrc_id", "change", "before_norm", "after_norm"
    )
