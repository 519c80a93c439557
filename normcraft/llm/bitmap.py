"""Set membership in a broadcast of fixed size.

One bit stands for the leading bits of a 64-bit hash. A member is always found; others
are found by chance, more often the fuller the map, so a join or count must follow where
that matters. The map takes 16 MB however many members it has.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def build(members: DataFrame, column: str) -> np.ndarray:
    """The map of a column of hashes, combined cell by cell on the executors."""
    bits = members.select(F.shiftrightunsigned(column, 64 - BITS).alias("bit"))
    cells = bits.selectExpr("shiftright(bit, 6) AS cell", "shiftleft(1L, CAST(bit & 63 AS INT)) AS bits")
    table = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    packed = np.zeros(2 ** (BITS - 6), np.int64)
    packed[table.column("cell").to_numpy()] = table.column("bits").to_numpy()
    return packed.view(np.uint8)


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes may be members."""
    bit = (hashes.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
