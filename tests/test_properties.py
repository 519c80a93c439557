"""Properties of the calculators on small generated schedules (made up for the tests)."""

import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from normcraft.plans import calculators
from tests.fixtures import assignment, norm, write_tables

ITEMS = ["B1", " B1", "B2", None]
TYPES = ["Material", " material ", "Nonlabor", "NONLABOR", "Labor", "Expense", None]
QTY = ["1", "2.5", " 3 ", "tbd", "", None]

rows_st = st.lists(
    st.tuples(st.sampled_from(["A1", "A2", " A1"]), st.sampled_from(["M1", "EQ1", "LB1", "EQ2"]),
              st.sampled_from(TYPES), st.sampled_from(ITEMS), st.sampled_from(QTY)),
    min_size=1, max_size=12,
)
norms_st = st.lists(
    st.tuples(st.sampled_from(["B1", "B2", None]), st.sampled_from(["EQ1", "LB1", "EQ2"]),
              st.sampled_from(["Nonlabor", "labor"]), st.sampled_from(["0.5", "2", "tbd"])),
    min_size=0, max_size=6,
)


def _tables(spark, rows, norms):
    base = os.path.join(tempfile.mkdtemp(prefix="normcraft-prop-"), "t")
    a = [assignment(i + 1, t, r, ty, it, q, q, q) for i, (t, r, ty, it, q) in enumerate(rows)]
    n = [norm(i + 1, it, r, ty, v) for i, (it, r, ty, v) in enumerate(norms)]
    return write_tables(spark, base, a, n)


def _lines_per_item(norms):
    return Counter(it for it, _, _, _ in norms)


def _clean(v):
    return v.strip() if isinstance(v, str) else v


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_st, norms=norms_st)
def test_generation_adds_one_row_per_row_and_line(spark, rows, norms):
    base = _tables(spark, rows, norms)
    k = _lines_per_item(norms)
    expected = len(rows) + sum(k[_clean(it)] for _, _, _, it, _ in rows)
    assert calculators.assign_nonlabor(spark, base).count() == expected
    assert calculators.assign_labor_nonlabor(spark, base).count() == expected


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_st, norms=norms_st)
def test_recalculation_keeps_rows_unless_ambiguous(spark, rows, norms):
    base = _tables(spark, rows, norms)
    keys = Counter((it, r) for it, r, _, _ in norms)
    ambiguous = any(
        (_clean(ty) or "").lower() == "nonlabor" and keys[(_clean(it), _clean(r))] >= 2
        for _, r, ty, it, _ in rows
    )
    out = calculators.recalculate_nonlabor(spark, base)
    assert out.count() == (0 if ambiguous else len(rows))
    if not ambiguous:
        again = {r.row_ord: (r.target_qty, r.act_qty) for r in out.collect()}
        assert len(again) == len(rows)
