"""Fill-in-the-middle training examples: texts cut in three, the middle moved to the end.

A text is cut at two line ends drawn from a hash of its id, and written as
``<P>``prefix``<S>``suffix``<M>``middle (form ``psm``) or ``<S>``suffix``<P>``prefix``<M>``middle
(form ``spm``), so a model that reads left to right learns to fill gaps. ``restore`` gives
back the exact text.

The line ends of all texts that a task holds form one compressed boundary set. Positions
are grouped by their high bits into containers, each stored as a list, a bitmap or runs,
whichever suits it, with the number of positions before it. The n-th line end is found by a
search over those numbers and a selection inside one container.

Defined cases: a null text is empty. An empty text, or one that already holds one of the
marks, stays ``plain``: it is the output itself, without cuts. A null id draws as an empty
one; repeated rows draw the same cuts. Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normcraft.llm.words import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
CONTAINER_BITS = 16
ARRAY_SIZE = 4096  # more positions than this take less room in a bitmap


class _Array:
    def __init__(self, low: np.ndarray) -> None:
        self._low = low.astype(np.uint16)

    def select(self, rank: np.ndarray) -> np.ndarray:
        return self._low[rank].astype(np.int64)


class _Runs:
    def __init__(self, low: np.ndarray, first: np.ndarray) -> None:
        self._start, self._before = low[first].astype(np.uint16), first

    def select(self, rank: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self._before, rank, "right") - 1
        return self._start[run].astype(np.int64) + rank - self._before[run]


class _Bitmap:
    def __init__(self, low: np.ndarray) -> None:
        bits = np.zeros(2**CONTAINER_BITS, np.uint8)
        bits[low] = 1
        self._bytes = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._bytes).sum(axis=1, dtype=np.int64))])

    def select(self, rank: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._before, rank, "right") - 1
        seen = np.unpackbits(self._bytes[word], axis=1, bitorder="little").cumsum(axis=1)
        return word * 64 + (seen > (rank - self._before[word])[:, None]).argmax(axis=1)


class BoundarySet:
    """Ascending positions, compressed, of which the n-th can be looked up."""

    def __init__(self, positions: np.ndarray) -> None:
        high = positions >> CONTAINER_BITS
        self._before = np.flatnonzero(np.diff(high, prepend=-1))
        self._high = high[self._before]
        self.containers = [self._container(part & (2**CONTAINER_BITS - 1)) for part in np.split(positions, self._before[1:])]

    @staticmethod
    def _container(low: np.ndarray) -> _Array | _Runs | _Bitmap:
        first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        if 2 * len(first) < min(len(low), ARRAY_SIZE):
            return _Runs(low, first)
        return _Array(low) if len(low) <= ARRAY_SIZE else _Bitmap(low)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions with these ranks, counted from 0."""
        found = np.zeros(len(ranks), np.int64)
        owner = np.searchsorted(self._before, ranks, "right") - 1
        for at in np.unique(owner):
            here = owner == at
            low = self.containers[at].select(ranks[here] - self._before[at])
            found[here] = (self._high[at] << CONTAINER_BITS) + low
        return found


def _line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[BoundarySet, np.ndarray]:
    """Ends of all lines, and how many lie before each text; a text's end closes its last line."""
    ends = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets[1:][np.diff(offsets) > 0])
    return BoundarySet(ends), np.searchsorted(ends, offsets, "right")


def rearrange(texts: pa.Array, first: np.ndarray, second: np.ndarray, form: list[str]) -> pa.RecordBatch:
    """Cut every text after ``first`` and ``second`` lines, both taken modulo its lines + 1."""
    data, offsets = text_bytes(texts)
    ends, before = _line_ends(data, offsets)
    lines = np.diff(before)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    cuts = np.sort(np.stack([first % (lines + 1), second % (lines + 1)]), axis=0)
    at = np.broadcast_to(offsets[:-1], cuts.shape).copy()
    at[cuts > 0] = ends.select((before[:-1] + cuts - 1)[cuts > 0])

    whole, marks = data.tobytes(), [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    forms, outputs = [], []
    for wanted, begin, low, high, end in zip(form, offsets[:-1], *at, offsets[1:]):
        text = whole[begin:end]
        if not text or any(mark in text for mark in marks):
            wanted = PLAIN
        prefix, middle, suffix = marks[0] + whole[begin:low], marks[2] + whole[low:high], marks[1] + whole[high:end]
        forms.append(wanted)
        outputs.append({PLAIN: [text], PSM: [prefix, suffix, middle], SPM: [suffix, prefix, middle]}[wanted])
    plain = np.array([f == PLAIN for f in forms], bool)
    return pa.RecordBatch.from_arrays([
        pa.array(lines), pa.array(forms, pa.string()),
        pa.array(chars[at[0]] - chars[offsets[:-1]], mask=plain), pa.array(chars[at[1]] - chars[at[0]], mask=plain),
        pa.array([b"".join(parts).decode() for parts in outputs], pa.string()),
    ], ["n_lines", "form", "prefix_chars", "middle_chars", "output"])


def transform(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document its lines, form, code points of prefix and middle, and the output.

    ``percent`` of the texts are rearranged, and ``spm_percent`` of those have the suffix
    in front.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")

    form = F.when(draw(2) % 100 >= percent, PLAIN).when(draw(3) % 100 < spm_percent, SPM).otherwise(PSM)
    drawn = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), digest.alias("digest")).select(
        "doc_id", "text", draw(0).alias("first"), draw(1).alias("second"), form.alias("form")
    )
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            made = rearrange(
                rows.column("text"), rows.column("first").to_numpy(), rows.column("second").to_numpy(),
                rows.column("form").to_pylist(),
            )
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *made.columns], ["doc_id", *made.schema.names])

    return drawn.mapInArrow(
        cut, f"doc_id {id_type}, n_lines long, form string, prefix_chars long, middle_chars long, output string"
    )


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    after_prefix, after_suffix = F.substring_index(head, PREFIX, -1), F.substring_index(head, SUFFIX, -1)
    return (
        F.when(form == PSM, F.concat(F.substring_index(after_prefix, SUFFIX, 1), middle, after_suffix))
        .when(form == SPM, F.concat(after_prefix, middle, F.substring_index(after_suffix, PREFIX, 1)))
        .otherwise(output)
    )
