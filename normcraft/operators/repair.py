"""Filling cells that an export lacks from the same assignment in earlier exports.

The candidates are one row per export and assignment key with the value that all its rows
agree on. A window over a key's exports carries the latest ones forward, so its size is
the number of exports, however many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILLED = ("item_key", "budgeted", "actual", "remaining")
_KEY = ("task_key", "rsrc_key")


def _value(column: str) -> Column:
    """The cell, null where it is missing; a blank item is missing."""
    return F.nullif(column, F.lit("")) if column == "item_key" else F.col(column)


def fill_from_earlier(rows: DataFrame) -> DataFrame:
    """``rows`` (clean, without copies) with missing items and quantities filled.

    A missing cell takes the value of the project's latest earlier export in which rows of
    the same activity and resource have one; where those disagree it stays as it is.
    Rows without an activity or a resource neither give nor take. ``filled`` counts the
    cells filled in a row.
    """
    keyed = rows.filter(" and ".join(f"{k} <> ''" for k in _KEY))
    offers = keyed.groupBy("proj_id", "source_file", *_KEY).agg(
        F.min("data_date").alias("data_date"),
        *(F.min(_value(c)).alias(f"least_{c}") for c in FILLED),
        *(F.max(_value(c)).alias(f"most_{c}") for c in FILLED),
    )
    before = Window.partitionBy("proj_id", *_KEY).orderBy("data_date", "source_file").rowsBetween(Window.unboundedPreceding, -1)

    def latest(c: str) -> Column:
        least, most = F.col(f"least_{c}"), F.col(f"most_{c}")
        offer = F.when(least.isNotNull(), F.struct(F.when(least == most, least).alias("agreed")))
        return F.last(offer, ignorenulls=True).over(before)["agreed"]

    found = offers.select(
        *(F.col(c).alias(f"o_{c}") for c in ("proj_id", "source_file", *_KEY)), *(latest(c).alias(f"earlier_{c}") for c in FILLED)
    ).filter(F.coalesce(*(F.col(f"earlier_{c}").cast("string") for c in FILLED)).isNotNull())
    same = [F.col(c) == F.col(f"o_{c}") for c in ("proj_id", "source_file", *_KEY)]
    joined = rows.join(found, same, "left")
    fills = [_value(c).isNull() & F.col(f"earlier_{c}").isNotNull() for c in FILLED]
    return joined.withColumns({
        "filled": sum((f.cast("int") for f in fills), F.lit(0)),
        **{c: F.when(f, F.col(f"earlier_{c}")).otherwise(F.col(c)) for c, f in zip(FILLED, fills)},
    }).select(*rows.columns, "filled")
