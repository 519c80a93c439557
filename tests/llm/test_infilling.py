"""Fill-in-the-middle examples against a plain version, and back to the exact text."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from normcraft.llm import fill_in_middle
from normcraft.llm.fill_in_middle import BoundarySet
from tests.llm.cases import ODD_TEXTS, as_sorted, frame

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def _expected(row_id, text):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if row_id is None else row_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = LINE.findall(text)
    low, high = sorted(d % (len(lines) + 1) for d in draws[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return row_id, len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if draws[3] % 100 < 50:
        return row_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return row_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_version_and_restore(spark):
    texts = [*ODD_TEXTS, "\n", "\n\n\n", "a\n\nb", "é\r\nß\n日本\n", "<P", "has <M> inside\nit", "<\nP><\nS>", "line\n" * 70_000, "no end\n" * 9 + "x"]
    made = list(enumerate(texts * 3)) + [(None, "one\ntwo\nthree"), (3, texts[3])]
    found = fill_in_middle.transform(frame(spark, made))
    assert as_sorted(found.collect()) == as_sorted(_expected(*row) for row in made)
    restored = found.select("doc_id", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert as_sorted(restored) == as_sorted((i, text or "") for i, text in made)
    assert fill_in_middle.transform(frame(spark, [])).count() == 0


def test_rates_apply(spark):
    docs = frame(spark, [(i, "a\nb\nc") for i in range(400)])
    forms = {r.form: r["count"] for r in fill_in_middle.transform(docs, percent=50, spm_percent=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 140 < forms["psm"] < 260


@pytest.mark.parametrize("spacing", [[1], [1, 7], [3], [40, 900], [70_000, 1]])
def test_every_container_selects_exactly(spacing):
    positions = np.cumsum(np.resize(spacing, 30_000)) + 65_530
    ranks = np.random.default_rng(1).integers(0, len(positions), 500)
    assert (BoundarySet(positions).select(ranks) == positions[ranks]).all()


def test_containers_take_the_form_that_suits_them():
    def kinds(positions):
        return {type(c).__name__ for c in BoundarySet(np.asarray(positions)).containers}

    assert kinds(range(60_000)) == {"_Runs"}
    assert kinds(range(0, 60_000, 2)) == {"_Bitmap"}
    assert kinds(range(0, 60_000, 900)) == {"_Array"}
