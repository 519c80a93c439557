import math
import random

import pytest
from pyspark.sql import functions as F

from normcraft.functions import clean_text, is_junk_number, parse_number, title_case, type_class


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_clean_text_strips_unicode_space_and_keeps_case(spark):
    values = ["\tB1\t", " B1　", "   ", None, " b1 "]
    assert _one(spark, values, clean_text) == ["B1", "B1", "", None, "b1"]


def test_parse_number_accepts_plain_decimals(spark):
    values = ["12", " 12 ", "1e3", ".5", "5.", "+3", "12.0", "-2.5E-1"]
    assert _one(spark, values, parse_number) == [12.0, 12.0, 1000.0, 0.5, 5.0, 3.0, 12.0, -0.25]


def test_parse_number_rejects_junk(spark):
    values = ["1,200", "12h", "1d", "1f", "0x1p3", "1_0", "NaN", "inf", "", "tbd", None, "-", "?"]
    assert _one(spark, values, parse_number) == [None] * len(values)


def test_junk_flags_present_non_numbers_only(spark):
    values = ["", "1,200", " 12 ", "12.0", None, "n/a"]
    assert _one(spark, values, is_junk_number) == [True, True, False, False, False, True]


def test_title_case_capitalises_after_any_non_letter(spark):
    values = ["non-labor", "NONLABOR", "labor", "NonLabor", "1st item", "", None]
    assert _one(spark, values, title_case) == ["Non-Labor", "Nonlabor", "Labor", "Nonlabor", "1St Item", "", None]


def test_type_class_folds_spellings(spark):
    values = [" Material ", "NONLABOR", "labor", "Expense", None, "non-labor"]
    assert _one(spark, values, type_class) == ["material", "nonlabor", "labor", "other", "other", "other"]


def test_exact_sums_do_not_depend_on_the_order(spark):
    from normcraft.functions.numbers import difference, exact_sum, total

    rng = random.Random(4)
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-8, 25) for _ in range(400)] + [None, 0.1, 0.2, 0.3, 0.7]
    found = set()
    for _ in range(4):
        rng.shuffle(values)
        rows = spark.createDataFrame([(v,) for v in values], "x double").repartition(rng.randint(1, 5))
        found.add(rows.agg(exact_sum("x").alias("s")).select(total("s")).first()[0])
    assert len(found) == 1 and found.pop() == pytest.approx(math.fsum(v for v in values if v is not None), rel=1e-12)
    small = spark.createDataFrame([(0.1, 1.0), (0.2, None), (0.3, 1e-10)], "a double, b double")
    sums = small.agg(exact_sum("a").alias("a"), exact_sum("b").alias("b"), exact_sum(F.lit(None).cast("double")).alias("none"))
    assert sums.select(total("a"), total("b"), total("none"), difference(F.col("b"), F.col("none"))).first() == (0.6, 1.0000000001, 0.0, 1.0000000001)
