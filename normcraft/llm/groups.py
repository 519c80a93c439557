"""Whole groups of sorted rows from a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows in tables that never part a group; rows of a group must come together."""
    held: list[pa.RecordBatch] = []

    def last_group(batch: pa.RecordBatch) -> int:
        """First row of the batch's last group."""
        other = np.zeros(len(batch), bool)
        for key in keys:
            values = batch.column(key).to_numpy()
            other |= values != values[-1]
        return int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0

    for batch in filter(len, batches):
        cut = last_group(batch)
        if not cut and held and any(held[-1].column(key)[-1] != batch.column(key)[0] for key in keys):
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
