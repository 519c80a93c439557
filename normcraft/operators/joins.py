"""Join helpers: null-safe key conditions and size-checked broadcasts.

Keys in schedule exports may be missing, and missing keys must match each other
(a blank BOQ item joins blank items). ``eqNullSafe`` keeps that rule and still
plans as a hash or sort-merge equi-join on (coalesce(k), isnull(k)).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup sent whole to every executor; a larger one is joined by a shuffle. The norm
# tables and the project and export listings are far below it.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 * 2**20
_VALUE_BYTES = 16  # what a value takes besides its text


class Size(NamedTuple):
    """Rows of a table and about how many bytes they take in memory."""

    rows: int
    bytes: int

    def fits_broadcast(self) -> bool:
        return self.rows <= BROADCAST_ROWS and self.bytes <= BROADCAST_BYTES


def measure(df: DataFrame) -> Size:
    """Size of a table, counted up to the first row beyond the largest broadcast."""
    texts = [f.name for f in df.schema if not isinstance(f.dataType, (T.NumericType, T.DatetimeType, T.BooleanType))]
    width = reduce(add, (F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in texts), F.lit(_VALUE_BYTES * len(df.columns)))
    found = df.select(width.cast("long").alias("width")).limit(BROADCAST_ROWS + 1).agg(F.count("*"), F.sum("width")).first()
    return Size(found[0], found[1] or 0)


def null_safe_keys(pairs: Sequence[tuple[str, str]]) -> Column:
    """AND of null-safe equalities between uniquely named left and right columns."""
    cond = None
    for left, right in pairs:
        term = F.col(left).eqNullSafe(F.col(right))
        cond = term if cond is None else cond & term
    return cond


def broadcast_bounded(df: DataFrame, bound: DataFrame | None = None, size: Size | None = None) -> DataFrame:
    """Broadcast ``df`` only when a measured size proves it small; otherwise return it as is.

    The proof is, in order of preference: ``size``, the known size of a table that ``df``
    is derived from (as the norm table of every norm lookup); the size of ``bound``, a
    table that is cheap to read and no smaller (the export listing bounds any result per
    export); or the size of ``df`` itself. Without the proof the planner keeps a shuffle
    join, which may still become a broadcast at run time.
    """
    size = size or measure(df if bound is None else bound)
    return F.broadcast(df) if size.fits_broadcast() else df
