"""Shards of near-equal size by histogram sort.

Every row has a sort key: a hash of its text, then of its id, so equal texts stay
together unless one text fills more than a shard. The boundaries between shards are
found by probing: all partitions count the exact bytes below a set of candidate keys,
the candidates around each wanted boundary are refined, and this repeats until every
boundary is within tolerance or falls between two neighbouring keys. Only then do the
rows move, once, to their final place. A boundary that would part equal texts moves to the
nearer end of them, unless they fill more than a shard.

Large shards are cut into parts of about ``PART_BYTES`` in the same way, so no task
sorts a whole shard.

Defined cases: a null text has no bytes; each row also weighs ``ROW_BYTES``. Rows equal
in text and id share a key and are never parted. With fewer rows than shards some shards
stay empty. Columns already named like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normcraft.llm.storage import materialize

ROW_BYTES = 16
PART_BYTES = 64_000_000
TOLERANCE = 0.001  # of a shard's size
PROBES = 32  # candidates inside each open interval
KEY_END = 2**63 - 1
ROW_KEY_BITS = 23


def size_of(text: Column) -> Column:
    """Bytes a row counts for."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(ROW_BYTES)


def sort_key(text: Column, row_id: Column) -> Column:
    """40 bits of the text's hash above 23 bits of the row's."""
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 1 + ROW_KEY_BITS), ROW_KEY_BITS)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id, text), 64 - ROW_KEY_BITS))


def _totals_below(sizes: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe."""
    schema = "bin int, bytes long, rows long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            bins = np.searchsorted(probes, batch.column("key").to_numpy(), "right")
            np.add.at(held[0], bins, batch.column("size").to_numpy())
            held[1] += np.bincount(bins, minlength=len(probes) + 1)
        full = np.flatnonzero(held[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(full.astype(np.int32)), pa.array(held[0][full]), pa.array(held[1][full])], ["bin", "bytes", "rows"]
        )

    histogram = np.zeros((2, len(probes) + 1), np.int64)
    summed = sizes.mapInArrow(count, schema).groupBy("bin").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    for row in summed.collect():  # one row per bin at most
        histogram[:, row["bin"]] = row["bytes"], row["rows"]
    below = np.cumsum(histogram, axis=1)[:, :-1]
    return below[0], below[1]


@dataclass(frozen=True)
class Boundaries:
    """Keys that begin parts 1, 2, ..., and the rows before each part."""

    keys: np.ndarray
    rows_before: np.ndarray
    parts_per_shard: int


def find_boundaries(sizes: DataFrame, shards: int) -> Boundaries:
    """Probe the (key, size) rows until all boundaries are settled."""
    total, rows = sizes.agg(F.sum("size"), F.count("*")).first()
    total = total or 0
    per_shard = max(1, -(-total // (shards * PART_BYTES)))
    parts = shards * per_shard
    wanted = total * np.arange(1, parts) / parts
    tolerance = TOLERANCE * total / shards
    # For each boundary the nearest keys known to lie below and above it: key, bytes, rows.
    low, high = np.zeros((3, parts - 1), np.int64), np.zeros((3, parts - 1), np.int64)
    high[0], high[1], high[2] = KEY_END, total, rows

    def is_open() -> np.ndarray:
        miss = np.minimum(wanted - low[1], high[1] - wanted)
        return (miss > tolerance) & (high[0] - low[0] > 1) & (high[2] - low[2] > 1)

    while (unsettled := is_open()).any():
        inside = np.arange(1, PROBES + 1)
        gap = (high[0] - low[0])[unsettled, None]
        steps = gap // (PROBES + 1) * inside + gap % (PROBES + 1) * inside // (PROBES + 1)
        probes = np.unique(low[0][unsettled, None] + steps)
        below = np.vstack([probes, *_totals_below(sizes, probes)])
        after = np.searchsorted(below[1], wanted, "right")  # the first probe with more bytes below it than wanted
        for side, at in ((low, after - 1), (high, after)):
            found = (at >= 0) & (at < len(probes))
            new = below[:, np.clip(at, 0, len(probes) - 1)]
            closer = found & (new[0] > low[0] if side is low else new[0] < high[0])
            side[:, closer] = new[:, closer]
    nearer = np.where(wanted - low[1] <= high[1] - wanted, low, high)
    if shards > 1 and rows:
        _keep_texts_whole(sizes, nearer, wanted, total, rows, per_shard)
    return Boundaries(nearer[0], np.concatenate([[0], nearer[2]]), per_shard)


def _keep_texts_whole(sizes: DataFrame, found: np.ndarray, wanted: np.ndarray, total: int, rows: int, per_shard: int) -> None:
    """Move the boundaries between shards out of equal texts; ``found`` has key, bytes, rows."""
    ends = np.arange(per_shard - 1, len(wanted), per_shard)
    begin = found[0, ends] >> ROW_KEY_BITS << ROW_KEY_BITS
    last = KEY_END - 2**ROW_KEY_BITS + 1
    after = np.where(begin < last, np.minimum(begin, last) + 2**ROW_KEY_BITS, KEY_END)
    probes = np.unique([begin, after])
    below = np.vstack([probes, *_totals_below(sizes, probes)])
    below[1:, probes == KEY_END] = [[total], [rows]]
    before, behind = below[:, np.searchsorted(probes, begin)], below[:, np.searchsorted(probes, after)]
    whole = (found[0, ends] > begin) & (behind[1] - before[1] <= total / (len(ends) + 1))
    moved = np.where(wanted[ends] - before[1] <= behind[1] - wanted[ends], before, behind)
    found[:, ends[whole]] = moved[:, whole]
    # Boundaries inside a shard must not lie beyond its ends.
    edges = np.column_stack([np.zeros(3, np.int64), found[:, ends], [KEY_END, total, rows]])
    shard = np.arange(len(wanted)) // per_shard
    np.clip(found, edges[:, shard], edges[:, shard + 1], out=found)


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with ``shard`` and a gapless ``slot`` from 0 inside it."""
    key = sort_key(F.col(text_col), F.col(id_col))
    sizes = materialize(docs.select(key.alias("key"), size_of(F.col(text_col)).alias("size")), "shard-sizes")
    bounds = find_boundaries(sizes, shards)
    first_part = np.arange(len(bounds.rows_before)) // bounds.parts_per_shard * bounds.parts_per_shard
    slot_base = bounds.rows_before - bounds.rows_before[first_part]

    @F.pandas_udf(T.StructType([T.StructField("part", T.IntegerType()), T.StructField("base", T.LongType())]))
    def place(keys: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(bounds.keys, keys.to_numpy(), "right")
        return pd.DataFrame({"part": part.astype(np.int32), "base": slot_base[part]})

    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    row = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row")
    keyed = kept.select(row, key.alias("key"), F.col(id_col).alias("id")).withColumn("at", place("key"))
    order = F.row_number().over(Window.partitionBy("at.part").orderBy("key", "id"))
    return keyed.select(
        "row.*",
        F.floor(F.col("at.part") / bounds.parts_per_shard).cast("int").alias("shard"),
        (F.col("at.base") + order - 1).alias("slot"),
    )
