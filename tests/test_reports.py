"""Checks of jobs without reference SQL: against exact or brute-force answers."""

import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from normcraft.operators.graph import activity_components
from normcraft.plans import models, reports
from normcraft.plans.common import clean_rows, load
from tests.fixtures import GOLDEN_ASSIGNMENTS, GOLDEN_NORMS, assignment, norm, write_tables


@pytest.fixture(scope="module")
def mid_rows(spark, sf_mid):
    return spark.read.parquet(os.path.join(sf_mid, "assignments.parquet")).toPandas()


def _clean(s: pd.Series) -> pd.Series:
    return s.map(lambda v: v.strip() if isinstance(v, str) else v)


def test_heavy_resources_bounds(spark, sf_mid, mid_rows):
    counts = Counter(v for v in _clean(mid_rows["rsrc_id"]) if v is not None)
    n = sum(counts.values())
    got = {r.rsrc_id: r.est_rows for r in reports.approx_heavy_resources(spark, sf_mid).collect()}
    for rsrc, c in counts.items():
        if c >= 0.01 * n:
            assert rsrc in got
        if c < 0.009 * n:
            assert rsrc not in got
    for rsrc, est in got.items():
        assert abs(est - counts[rsrc]) <= 0.001 * n


def test_distinct_estimates(spark, sf_mid, mid_rows):
    exact = mid_rows.assign(r=_clean(mid_rows["rsrc_id"]), t=_clean(mid_rows["task_id"])).groupby("proj_id").agg(
        r=("r", "nunique"), t=("t", "nunique"))
    got = {r.proj_id: r for r in reports.approx_distinct_resources(spark, sf_mid).collect()}
    for proj, row in exact.iterrows():
        for true, est in ((row.r, got[proj].resources), (row.t, got[proj].activities)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_quantile_ranks(spark, sf_mid):
    rows = clean_rows(load(spark, sf_mid))
    from normcraft.functions import type_class

    vals = rows.select(type_class("type_clean").alias("c"), "budgeted").filter("budgeted is not null").toPandas()
    for r in reports.approx_quantity_quantiles(spark, sf_mid).collect():
        v = vals.loc[vals.c == r.type_class, "budgeted"].sort_values().to_numpy()
        assert r.n == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = (v < est).sum(), (v <= est).sum()
            assert lo - 0.01 * len(v) <= q * len(v) <= hi + 0.01 * len(v)


def test_sample_is_reproducible_and_stratified(spark, sf_mid, mid_rows):
    a = {r.row_ord for r in reports.stratified_sample_rows(spark, sf_mid).collect()}
    b = {r.row_ord for r in reports.stratified_sample_rows(spark, sf_mid).collect()}
    assert a == b
    per_file = mid_rows.drop_duplicates("row_ord").groupby("source_file").size()
    kept = mid_rows.drop_duplicates("row_ord").set_index("row_ord").loc[sorted(a)].groupby("source_file").size()
    for f, n in per_file.items():
        k = kept.get(f, 0)
        assert k >= 1 and abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_generation_fanout_golden(spark, scratch_dir):
    base = write_tables(spark, os.path.join(scratch_dir, "fan"), GOLDEN_ASSIGNMENTS, GOLDEN_NORMS)
    (r,) = reports.generation_fanout(spark, base).collect()
    # B1 rows 1,2,3,5 x 2 lines, B3 rows 6,7 x 1 line; A1/B1 already has EQ1 (3 rows), A2/B1 has EQ1 (1 row),
    # A3/B3 has EQ2 (2 rows).
    assert (r.existing_rows, r.generated_rows, r.already_assigned, r.max_per_row) == (9, 10, 6, 2)


def test_activity_groups_on_small_graph(spark, scratch_dir):
    rows = [assignment(i, t, "M1", "Material", item, "1", "1", "1") for i, (t, item) in enumerate(
        [("T1", "X"), ("T2", "X"), ("T2", "Y"), ("T3", "Y"), ("T4", "Z"), ("T5", None), ("T6", " Z")], start=1)]
    base = write_tables(spark, os.path.join(scratch_dir, "graph"), rows, GOLDEN_NORMS)
    got = {r.task_id: (r.group_id, r.group_size) for r in reports.activity_item_groups(spark, base).collect()}
    assert got == {"T1": ("T1", 3), "T2": ("T1", 3), "T3": ("T1", 3), "T4": ("T4", 2), "T6": ("T4", 2), "T5": ("T5", 1)}


def test_remaining_units_model_on_held_out_rows(spark, scratch_dir):
    # Made-up schedule: equipment remaining units are 0.5 (EQA) or 2.0 (EQB) per remaining material unit.
    rows, norms_, n = [], [], 0
    for a in range(40):
        item = f"I{a % 4}"
        mat = 10.0 + a
        rows.append(assignment(n := n + 1, f"A{a}", "M1", "Material", item, str(mat + 5), "5", str(mat)))
        for rsrc, ratio in (("EQA", 0.5), ("EQB", 2.0)):
            rows.append(assignment(n := n + 1, f"A{a}", rsrc, "Nonlabor", item, "0", "0", str(ratio * mat * (1 + 0.01 * (a % 3)))))
    for i, item in enumerate(["I0", "I1", "I2"]):
        norms_ += [norm(10 * i + 1, item, "EQA", "Nonlabor", "0.5"), norm(10 * i + 2, item, "EQB", "Nonlabor", "2")]
    base = write_tables(spark, os.path.join(scratch_dir, "model"), rows, norms_)
    got = models.predict_remaining_equipment_units(spark, base).collect()
    assert got and all(r.boq_item == "I3" for r in got)
    for r in got:
        assert abs(r.predicted_remaining - r.exported_remaining) <= 0.03 * r.exported_remaining


def test_anomaly_scores_flag_outliers_only(spark, scratch_dir):
    # Made-up rows: one resource and item with budgets near 100 and one far outlier.
    budgets = [95, 98, 99, 100, 100, 101, 102, 105, 97, 103, 1000]
    rows = [assignment(i, f"A{i}", "EQ1", "Nonlabor", "B1", str(b), "0", str(b), target_cost=10.0 * b)
            for i, b in enumerate(budgets, start=1)]
    base = write_tables(spark, os.path.join(scratch_dir, "anom"), rows, GOLDEN_NORMS)
    got = models.anomalous_assignment_rows(spark, base).collect()
    assert [r.row_ord for r in got] == [11]
    med = pd.Series(budgets).median()
    mad = (pd.Series(budgets) - med).abs().median()
    assert abs(got[0].score - 0.6745 * (1000 - med) / mad) < 1e-6


def test_activity_groups_on_a_long_chain(spark, scratch_dir):
    # Made-up chain: activity T{i} uses items I{i} and I{i+1}, so all 40 activities connect.
    rows, n = [], 0
    for i in range(40):
        for item in (f"I{i:02d}", f"I{i + 1:02d}"):
            n += 1
            rows.append(assignment(n, f"T{39 - i:02d}", "M1", "Material", item, "1", "1", "1"))
    base = write_tables(spark, os.path.join(scratch_dir, "chain"), rows, GOLDEN_NORMS)
    got = {(r.group_id, r.group_size) for r in reports.activity_item_groups(spark, base).collect()}
    assert got == {("T00", 40)}


def test_heavy_resources_with_a_hot_resource_over_many_partitions(spark, scratch_dir):
    # Made-up rows: one resource on a third of 3,000 rows, 40 resources at 1.5% and a long tail.
    rows, n = [], 0
    for i in range(3000):
        if i % 3 == 0:
            r = "HOT"
        elif i % 3 == 1 and i < 1800 + 1:
            r = f"MID{i % 40:02d}"
        else:
            r = f"TAIL{i}"
        n += 1
        rows.append(assignment(n, f"A{i % 50}", r, "Material", "B1", "1", "1", "1"))
    base = write_tables(spark, os.path.join(scratch_dir, "heavy"), rows, GOLDEN_NORMS)
    spark.read.parquet(os.path.join(base, "assignments.parquet")).repartition(13).write.parquet(
        os.path.join(scratch_dir, "heavy13", "assignments.parquet"))
    for name in ("boq_norms", "projects", "export_files"):
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).write.parquet(
            os.path.join(scratch_dir, "heavy13", f"{name}.parquet"))
    counts = Counter(r["rsrc_id"] for r in rows)
    got = {r.rsrc_id: r.est_rows for r in reports.approx_heavy_resources(spark, os.path.join(scratch_dir, "heavy13")).collect()}
    for rsrc, c in counts.items():
        assert (rsrc in got) == (c >= 0.01 * 3000) or 0.009 * 3000 <= c < 0.01 * 3000
    assert abs(got["HOT"] - 1000) <= 3


def test_sample_keeps_one_row_of_a_tiny_export(spark, scratch_dir):
    rows = GOLDEN_ASSIGNMENTS + [assignment(99, "Z1", "M1", "Material", "B1", "1", "1", "1", source_file="TINY.xlsx")]
    base = write_tables(spark, os.path.join(scratch_dir, "tiny"), rows, GOLDEN_NORMS)
    got = reports.stratified_sample_rows(spark, base).collect()
    assert {r.source_file for r in got} == {"F1.xlsx", "TINY.xlsx"}
    assert [r.row_ord for r in got if r.source_file == "TINY.xlsx"] == [99]


def test_heavy_resource_on_exactly_one_percent_is_found(spark, scratch_dir):
    # Made-up rows: one resource on exactly 1% of 20,000 rows, the others equally common.
    from pyspark.sql import functions as F

    base = write_tables(spark, os.path.join(scratch_dir, "one"), GOLDEN_ASSIGNMENTS, GOLDEN_NORMS)
    one = spark.read.parquet(os.path.join(base, "assignments.parquet")).limit(1).drop("rsrc_id")
    many = spark.range(20_000).select(F.when(F.col("id") < 200, "HOT").otherwise(F.concat(F.lit("R"), F.col("id") % 990)).alias("rsrc_id"))
    wide = os.path.join(scratch_dir, "wide")
    one.crossJoin(many).write.parquet(os.path.join(wide, "assignments.parquet"))
    for name in ("boq_norms", "projects", "export_files"):
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).write.parquet(os.path.join(wide, f"{name}.parquet"))
    assert [(r.rsrc_id, r.est_rows) for r in reports.approx_heavy_resources(spark, wide).collect()] == [("HOT", 200)]


def test_anomaly_in_a_constant_group_and_in_a_small_one(spark, scratch_dir):
    # Made-up rows: nineteen equal budgets and one far off; a rare item far above its resource's budgets.
    budgets = [("B1", 100.0)] * 19 + [("B1", 1_000_000.0), ("B9", 900_000.0)]
    rows = [assignment(i, f"A{i}", "EQ1", "Nonlabor", item, str(b), "0", str(b), target_cost=b)
            for i, (item, b) in enumerate(budgets, start=1)]
    base = write_tables(spark, os.path.join(scratch_dir, "const"), rows, GOLDEN_NORMS)
    assert sorted(r.row_ord for r in models.anomalous_assignment_rows(spark, base).collect()) == [20, 21]


def test_every_row_without_a_norm_gets_a_prediction(spark, sf_small):
    got = models.predict_remaining_equipment_units(spark, sf_small)
    assert got.count() > 0 and got.filter("predicted_remaining IS NULL").count() == 0


def test_linked_activities_keep_size_estimates_small(spark):
    """A long chain takes several rounds; estimates that multiply with each would fill the driver's memory."""
    order = [7, 2, 11, 4, 9, 0, 6, 1, 10, 3, 8, 5]
    chain = [("x", f"A{a:02}", f"i{n}") for n, pair in enumerate(zip(order, order[1:])) for a in pair]
    edges = spark.createDataFrame([*chain, ("y", "A01", "i0"), ("y", "A02", "i0")], "source_file string, task string, item string")
    alone = spark.createDataFrame([("y", "A00")], "source_file string, task string")
    found = activity_components(edges, edges.select("source_file", "task").distinct().union(alone))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 1000
    assert {tuple(r) for r in found.collect()} == {
        *(("x", f"A{a:02}", "A00", 12) for a in order), ("y", "A00", "A00", 1), ("y", "A01", "A01", 2), ("y", "A02", "A01", 2)}


def test_rows_are_scored_where_they_are_stored(spark, sf_small):
    plan = models.anomalous_assignment_rows(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
