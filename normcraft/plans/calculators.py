"""Calculation jobs: equipment and labor units derived from material totals and norms.

A run is one export file (``source_file``); its norms are the lines of the norm
set its project uses.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normcraft.functions.text import LABOR, NONLABOR, clean_text, fold_type
from normcraft.operators import generate, quantities
from normcraft.functions import parse_number
from normcraft.operators.clean import TOTALS_COLUMNS, UNITS, clean_assignments, drop_copies, with_keys, with_norm_set
from normcraft.operators.joins import broadcast_bounded, null_safe_keys
from normcraft.operators.schema import from_report_headings, to_report_headings
from normcraft.operators.validate import NORM_COLUMNS, TYPED_NORM_COLUMNS, require_landed
from normcraft.plans.common import clean_rows, keyed_rows, load, norm_size, norms, typed_generation_rows
from normcraft.session import checkpoint_dir
from normcraft.sources.storage import fit_schema, write_runs
from normcraft.sources.tables import ASSIGNMENTS_SCHEMA, table_path
from normcraft.sources.versions import read_table, replace_table, table_exists, versions


def equipment_units_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calculated equipment units next to each export's material and equipment rows."""
    t = load(spark, base_dir)
    rows = clean_rows(t, with_sets=True, columns=TOTALS_COLUMNS)
    return quantities.equipment_units_report(rows, norms(t), norm_size=norm_size(t))


def labor_units_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calculated labor units next to each export's material and labor rows."""
    t = load(spark, base_dir)
    rows = clean_rows(t, with_sets=True, columns=TOTALS_COLUMNS)
    return quantities.equipment_units_report(rows, norms(t), norm_size=norm_size(t), kind=LABOR)


def missing_boq_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources the BOQ lists for an activity's item that no assignment provides, with the units needed."""
    t = load(spark, base_dir)
    rows = clean_rows(t, with_sets=True, columns=TOTALS_COLUMNS)
    totals = quantities.material_totals(rows, (*quantities.RUN_KEY, "boq_file"))
    called_for = totals.join(
        quantities.key_lookup(norms(t), norm_size(t)), null_safe_keys([("boq_file", "l_file"), ("item_key", "l_item")])
    )
    assigned = rows.select("source_file", *(F.col(k).alias(f"a_{k}") for k in ("task_key", "item_key", "rsrc_key"))).distinct()
    provided = (called_for["source_file"] == assigned["source_file"]) & null_safe_keys(
        [("task_key", "a_task_key"), ("item_key", "a_item_key"), ("l_rsrc", "a_rsrc_key")])
    return called_for.join(assigned, provided, "left_anti").select(
        "source_file", F.col("task_key").alias("task_id"), F.col("item_key").alias("boq_item"),
        F.col("l_rsrc").alias("rsrc_id"), F.col("last_norm").alias("norm"),
        *((F.col(f"mat_{u}") * F.col("last_norm")).alias(u) for u in UNITS),
    )


def recalculate_nonlabor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every assignment row, with equipment units replaced by material totals x norm.

    Runs where an equipment row matches several norm lines are left out; see
    ``ambiguous_runs`` for the rows that block them. To
    recalculate inside a stored table, use ``store_recalculated_units``.
    """
    t = load(spark, base_dir)
    nm, n = norms(t), norm_size(t)
    kept = quantities.drop_ambiguous_runs(t.assignments, keyed_rows(t, with_sets=True), nm, t.export_files, n)
    rows = with_norm_set(clean_assignments(kept, None), t.projects)
    return quantities.recalculate_nonlabor(rows, nm, norm_size=n, runs_checked=True)


RECALCULATED, RESTORED = "recalculated", "restored"
_QUANTITIES = ("target_qty", "act_qty", "remain_qty")


def _as_numbers() -> list[Column]:
    return [parse_number(q).alias(u) for q, u in zip(_QUANTITIES, UNITS)]


def store_recalculated_units(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recalculate equipment units inside a stored assignments table and replace it whole.

    The table ``<out_dir>/assignments`` starts as the landed rows, each once, and keeps every
    version (``sources.versions``). Exports with an equipment row that matches several norm
    lines keep their stored rows untouched; the rows that block them go to
    ``<out_dir>/rejected-<run>``. Quantities keep the stored type, text. Returns the table as
    read back, with its quantities as numbers and whether the row's export was recalculated.
    """
    run = uuid.uuid4().hex
    out = (out_dir or f"{checkpoint_dir(spark)}/recalculated-{run}").rstrip("/")
    table, rejections = f"{out}/assignments", f"{out}/rejected-{run}"
    t = load(spark, base_dir)
    if not table_exists(spark, table):
        replace_table(spark, drop_copies(t.assignments), table, purpose="landed")
    stored = read_table(spark, table)
    t = replace(t, assignments=stored)
    nm, n = norms(t), norm_size(t)
    quantities.ambiguous_runs(keyed_rows(t, with_sets=True), nm, n).write.parquet(rejections)
    rejected = broadcast_bounded(spark.read.parquet(rejections).select(F.col("source_file").alias("r_file")).distinct())
    is_rejected = F.col("source_file") == F.col("r_file")

    rows = with_norm_set(with_keys(stored.join(rejected, is_rejected, "left_anti")), t.projects, t.size("projects"))
    recalculated = fit_schema(quantities.recalculate_nonlabor(rows, nm, norm_size=n, runs_checked=True), ASSIGNMENTS_SCHEMA)
    untouched = stored.join(rejected, is_rejected, "left_semi")
    replace_table(spark, recalculated.unionByName(untouched), table, purpose=RECALCULATED)

    after = read_table(spark, table).join(rejected, is_rejected, "left")
    return after.select(*ASSIGNMENTS_SCHEMA.names, *_as_numbers(), F.col("r_file").isNull().alias("recalculated"))


def undo_erased_units(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Put back the equipment units that a stored recalculation erased for want of a norm or material.

    Works on the table of ``store_recalculated_units``, which runs first if there is none.
    A quantity of an equipment row that the last recalculation left empty returns to what
    it was before; everything else stays. Returns the quantities as numbers and how many of
    them each row got back.
    """
    out = (out_dir or f"{checkpoint_dir(spark)}/recalculated-{uuid.uuid4().hex}").rstrip("/")
    table = f"{out}/assignments"
    if not table_exists(spark, table) or RECALCULATED not in versions(spark, table).values():
        store_recalculated_units(spark, base_dir, out)
    purposes = versions(spark, table)
    last = max(number for number, purpose in purposes.items() if purpose == RECALCULATED)
    before = max(number for number, purpose in purposes.items() if number < last and purpose != RECALCULATED)

    # Only equipment rows with an empty quantity can get one back; all others are copied as they are.
    is_equipment = F.coalesce(fold_type("rsrc_type") == NONLABOR, F.lit(False))
    is_erased = is_equipment & F.greatest(*(F.col(q).isNull() for q in _QUANTITIES))
    recalculated = read_table(spark, table, last)
    old = read_table(spark, table, before).filter(is_equipment).select(
        F.col("row_ord").alias("o_ord"), *(F.col(q).alias(f"o_{q}") for q in _QUANTITIES))
    joined = recalculated.filter(is_erased).join(old, F.col("row_ord") == F.col("o_ord"), "left")
    put_back = joined.withColumns({q: F.coalesce(q, f"o_{q}") for q in _QUANTITIES}).select(*ASSIGNMENTS_SCHEMA.names)
    replace_table(spark, recalculated.filter(~is_erased).unionByName(put_back), table, purpose=RESTORED)

    erased = recalculated.filter(is_erased).select(F.col("row_ord").alias("e_ord"), *(F.col(q).isNull().alias(f"e_{q}") for q in _QUANTITIES))
    restored = sum((F.coalesce(f"e_{q}", F.lit(False)) & F.col(u).isNotNull()).cast("int") for q, u in zip(_QUANTITIES, UNITS))
    now = read_table(spark, table)
    equipment = now.filter(is_equipment).select("row_ord", "source_file", *_as_numbers()).join(
        erased, F.col("row_ord") == F.col("e_ord"), "left").select("row_ord", "source_file", *UNITS, restored.alias("restored"))
    others = now.filter(~is_equipment).select("row_ord", "source_file", *_as_numbers(), F.lit(0).alias("restored"))
    return others.unionByName(equipment)


def recalculate_with_norms_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labor and equipment units of each export by its project's own norms, in the version
    issued last when the export was taken (0 when material or norm is missing).

    A project has few versions, so their issue times travel to the rows as one small array
    per project; the norms themselves grow with the projects and are joined by key.
    """
    lines = spark.read.parquet(table_path(base_dir, "project_norms"))
    issued = lines.groupBy("proj_id", "version").agg(F.min("issued_at").alias("issued"))
    versions = issued.groupBy(F.col("proj_id").alias("v_proj")).agg(F.collect_list(F.struct("issued", "version")).alias("versions"))
    in_force = F.array_max(F.filter("versions", lambda v: v["issued"] <= F.col("data_date")))["version"]
    norm = lines.groupBy(
        F.col("proj_id").alias("n_proj"), F.col("version").alias("n_version"),
        clean_text("boq_item").alias("n_item"), clean_text("boq_rsrc_id").alias("n_rsrc"),
    ).agg(F.max_by(parse_number("norm"), "line_ord").alias("norm"))

    rows = clean_rows(load(spark, base_dir), columns=(*TOTALS_COLUMNS, "data_date"))
    calculated = quantities.attach_material_totals(
        rows.filter(F.col("type_key").isin(LABOR, NONLABOR)), quantities.material_totals(rows))
    calculated = calculated.join(broadcast_bounded(versions), F.col("proj_id") == F.col("v_proj"), "left").withColumn("version", in_force)
    of_version = (F.col("proj_id") == F.col("n_proj")) & (F.col("version") == F.col("n_version"))
    calculated = calculated.join(norm, of_version & null_safe_keys([("item_key", "n_item"), ("rsrc_key", "n_rsrc")]), "left")
    return calculated.select(
        "row_ord", "source_file", "version", F.col("task_key").alias("task_id"), F.col("rsrc_key").alias("rsrc_id"),
        F.col("item_key").alias("boq_item"), "norm",
        *(F.coalesce(F.col(f"mat_{u}") * F.col("norm"), F.lit(0.0)).alias(u) for u in UNITS),
    )


def weekly_resource_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labor and equipment units needed per week over all projects.

    What each project's latest export still needs is spread evenly over the weeks from its
    data date to the planned finish. Needs are summed per project and resource before they
    are spread, so the weeks multiply only those sums.
    """
    t = load(spark, base_dir)
    nm, n, projects = norms(t), norm_size(t), t.size("projects")
    exports = t.assignments.select("proj_id", "data_date", "source_file").distinct()
    latest = exports.groupBy("proj_id").agg(F.max(F.struct("data_date", "source_file"))["source_file"].alias("l_file")).select("l_file")
    current = t.assignments.join(broadcast_bounded(latest, size=projects), F.col("source_file") == F.col("l_file"), "left_semi")
    rows = with_norm_set(clean_assignments(current, (*TOTALS_COLUMNS, "data_date")), t.projects, projects)

    needed = quantities.attach_material_totals(
        rows.filter(F.col("type_key").isin(LABOR, NONLABOR)), quantities.material_totals(rows))
    needed = needed.join(quantities.key_lookup(nm, n), null_safe_keys(
        [("boq_file", "l_file"), ("item_key", "l_item"), ("rsrc_key", "l_rsrc")]), "left")
    needed = needed.groupBy("proj_id", "data_date", "rsrc_key", "type_key").agg(
        F.sum(F.coalesce(F.col("mat_remaining") * F.col("last_norm"), F.lit(0.0))).alias("need"))

    finish = broadcast_bounded(t.projects.select(F.col("proj_id").alias("f_proj"), "plan_finish"), size=projects)
    first = F.date_trunc("week", "data_date").cast("date")
    last = F.greatest(first, F.date_trunc("week", "plan_finish").cast("date"))
    weeks = F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
    spread = needed.join(finish, F.col("proj_id") == F.col("f_proj")).select(
        F.explode(weeks).alias("week_start"), F.col("rsrc_key").alias("rsrc_id"), F.initcap("type_key").alias("rsrc_type"),
        (F.col("need") / F.size(weeks)).alias("units"))
    return spread.groupBy("week_start", "rsrc_id", "rsrc_type").agg(
        F.sum("units").alias("units"), F.count("*").alias("projects"))


def rejected_recalculation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equipment rows matching several norm lines, which block recalculation of their run."""
    t = load(spark, base_dir)
    return quantities.ambiguous_runs(clean_rows(t, with_sets=True, columns=TOTALS_COLUMNS[:7]), norms(t), norm_size(t))


def assign_nonlabor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing rows plus one 'Nonlabor' row per row and norm line of its item, recalculated."""
    require_landed(spark, base_dir, "boq_norms", NORM_COLUMNS)
    t = load(spark, base_dir)
    return generate.assign_nonlabor(clean_rows(t, with_sets=True), norms(t), norm_size(t))


def assign_labor_nonlabor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing rows plus BOQ-typed generated rows, labor and equipment recalculated (0 on failure)."""
    require_landed(spark, base_dir, "boq_norms", TYPED_NORM_COLUMNS)
    t = load(spark, base_dir)
    nm, n = norms(t), norm_size(t)
    return generate.assign_labor_nonlabor(typed_generation_rows(t, nm, n), nm, n)


def material_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material units per export, activity and BOQ item."""
    rows = clean_rows(load(spark, base_dir), columns=TOTALS_COLUMNS)
    return quantities.material_totals(rows).select(
        "source_file",
        F.col("task_key").alias("task_id"),
        F.col("item_key").alias("boq_item"),
        "mat_budgeted", "mat_actual", "mat_remaining", "rows",
    )


def activity_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity's status per export: the first non-null status in file order."""
    rows = clean_rows(load(spark, base_dir), columns=("row_ord", "source_file", "task_id", "TASK__status_code"))
    return generate.activity_status(rows).select(
        "source_file", F.col("task_key").alias("task_id"), "status", "distinct_statuses"
    )


def _report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load(spark, base_dir)
    return quantities.equipment_units_report(clean_rows(t, with_sets=True, columns=TOTALS_COLUMNS), norms(t), norm_size=norm_size(t))


def calc_coverage_by_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export: equipment report rows, how many calculated, and why the others failed."""
    eq = _report(spark, base_dir).filter(F.col("calc_ok").isNotNull())
    no_mat = F.col("mat_budgeted").isNull()
    no_norm = F.col("norm").isNull()
    return eq.groupBy("source_file").agg(
        F.count("*").alias("report_rows"),
        F.count_if(F.col("calc_ok")).alias("ok_rows"),
        F.count_if(no_mat).alias("no_material"),
        F.count_if(no_norm).alias("no_norm"),
        F.count_if(no_mat & no_norm).alias("both_missing"),
    )


def unmatched_equipment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equipment report rows that could not be calculated, naming the missing lookup."""
    eq = _report(spark, base_dir).filter(~F.col("calc_ok"))
    reason = (
        F.when(F.col("norm_ord").isNull(), "no_norm_line")
        .when(F.col("norm").isNull(), "junk_norm")
        .otherwise("no_material")
    )
    return eq.select("row_ord", "norm_ord", "source_file", "task_id", "rsrc_id", "boq_item", reason.alias("reason"))


def nonlabor_recalc_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old and recalculated units of each equipment row in runs that recalculate."""
    t = load(spark, base_dir)
    nm, n = norms(t), norm_size(t)
    kept = quantities.drop_ambiguous_runs(t.assignments, keyed_rows(t, with_sets=True), nm, t.export_files, n)
    rows = with_norm_set(clean_assignments(kept), t.projects)
    eq = quantities.recalculated_equipment(rows, nm, norm_size=n)
    return eq.select(
        "row_ord", "source_file",
        F.col("task_key").alias("task_id"),
        F.col("rsrc_key").alias("rsrc_id"),
        F.col("old_budgeted"), F.col("budgeted").alias("new_budgeted"),
        F.col("old_actual"), F.col("actual").alias("new_actual"),
        F.col("old_remaining"), F.col("remaining").alias("new_remaining"),
        (F.col("budgeted") - F.col("old_budgeted")).alias("delta_budgeted"),
        (F.col("old_budgeted").isNotNull() & F.col("budgeted").isNull()).alias("erased"),
    )


def _typed_output(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load(spark, base_dir)
    nm, n = norms(t), norm_size(t)
    return generate.assign_labor_nonlabor(typed_generation_rows(t, nm, n), nm, n)


def resource_demand_by_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derived labor and equipment units per export and resource after typed generation."""
    out = _typed_output(spark, base_dir)
    folded = F.lower(F.col("rsrc_type"))
    calc = out.filter(folded.isin(LABOR, NONLABOR))
    return calc.groupBy("source_file", "rsrc_id").agg(
        F.max(F.when(folded == LABOR, "Labor").otherwise("Nonlabor")).alias("rsrc_type"),
        F.sum("target_qty").alias("budgeted_units"),
        F.sum("act_qty").alias("actual_units"),
        F.sum("remain_qty").alias("remaining_units"),
        F.count("*").alias("assignment_rows"),
    )


def labor_units_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derived labor units per export and activity after typed generation."""
    out = _typed_output(spark, base_dir)
    labor = out.filter(F.lower(F.col("rsrc_type")) == LABOR)
    return labor.groupBy("source_file", "task_id").agg(
        F.sum("target_qty").alias("labor_budgeted"),
        F.sum("act_qty").alias("labor_actual"),
        F.sum("remain_qty").alias("labor_remaining"),
        F.count("*").alias("labor_rows"),
    )


def write_generated(df: DataFrame, path: str) -> None:
    """Write generation output per export: existing rows first by row_ord, then
    generated rows by row_ord and norm_ord."""
    ordered = df.withColumn("generated", F.col("norm_ord").isNotNull())
    write_runs(ordered, path, order=("generated", "row_ord", "norm_ord"))


def write_equipment_report(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the equipment units report under the headings planners know, and read it back
    under its column names.

    Each export's files hold its material rows, then its calculated rows. ``path`` is by
    default a folder of its own in the shared folder; exports written there before are
    replaced one by one.
    """
    report = to_report_headings(equipment_units_report(spark, base_dir)).withColumn("calculated", F.col("CALC_OK").isNotNull())
    path = path or f"{checkpoint_dir(spark)}/equipment-report-{uuid.uuid4().hex}"
    write_runs(report, path, order=("calculated", "row_ord", "norm_ord"))
    stored = spark.read.schema(report.schema).parquet(path)
    return from_report_headings(stored.select(*(f"`{c}`" for c in report.columns if c != "calculated")))
