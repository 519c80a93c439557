"""Number parsing for quantity and norm cells that arrive as sheet text.

A cell is a number when its trimmed text is a plain decimal with an optional
exponent. Everything else ('1,200', 'tbd', '', '1d', '0x1p3', 'inf', 'NaN') is
missing: Spark's own cast accepts several of those, so the pattern guards it.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from normcraft.functions.text import clean_text

# Optional sign, digits with an optional point (or a leading point), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column | str) -> Column:
    """Double value of a clean numeric cell, null for junk, blanks and nulls."""
    text = clean_text(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_junk_number(c: Column | str) -> Column:
    """True for a present cell whose trimmed text is not a number ('' included)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.coalesce(clean_text(col).rlike(NUMBER_PATTERN), F.lit(False))


# Magnitudes below each limit are summed as decimals with that many places.
_EXACT_PLACES = ((1e12, 18), (1e27, 4))


def exact_sum(c: Column | str) -> Column:
    """Aggregate whose ``total`` is the same whatever the order of the rows.

    Sums of floating-point numbers differ in their last digits with the order, which would
    show as changes between runs over the same quantities. Quantities are summed as
    decimals, very large ones apart and to fewer places; only those of 10^27 and more,
    which fit no decimal, are added as they are. Missing values count as 0.
    """
    value = F.col(c) if isinstance(c, str) else c
    parts, least = [], 0.0
    for limit, places in _EXACT_PLACES:
        inside = (F.abs(value) < limit) if not least else (F.abs(value) >= least) & (F.abs(value) < limit)
        kind = f"decimal(38,{places})"
        parts.append(F.coalesce(F.sum(F.when(inside, value).cast(kind)), F.lit(0).cast(kind)).alias(f"places_{places}"))
        least = limit
    return F.struct(*parts, F.coalesce(F.sum(F.when(F.abs(value) >= least, value)), F.lit(0.0)).alias("beyond"))


def _parts(total: Column) -> list[Column]:
    return [total[f"places_{places}"] for _, places in _EXACT_PLACES] + [total["beyond"]]


def total(exact: Column | str) -> Column:
    """An exact sum as a double."""
    return reduce(add, (part.cast("double") for part in _parts(F.col(exact) if isinstance(exact, str) else exact)))


def difference(after: Column, before: Column) -> Column:
    """Difference of two exact sums as a double, taken before rounding."""
    return reduce(add, ((a - b).cast("double") for a, b in zip(_parts(after), _parts(before))))
