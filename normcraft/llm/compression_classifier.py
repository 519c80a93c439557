"""Quality classifier that compares how well two dictionaries compress a text.

One Zstandard dictionary is built from good labelled text and one from bad. A text that
resembles the good examples compresses better with the good dictionary; the difference
in compressed size per byte, calibrated on labelled texts that neither dictionary has
seen, is the probability of the good label.

The model learns from a bounded sample of labelled rows: ``sample_rows`` of each label,
the ones with the least hash of their id, of at most ``sample_chars`` characters. Whole
texts are scored, in pieces small enough for the dictionaries to matter throughout.

Defined cases: a null or empty text has no difference and gets the calibrated score of
zero difference. With one label only, or none, every text scores the share of good
labels (0.5 without labels).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 256
DICTIONARY_BYTES = 112 * 1024


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _pieces(text: str | None) -> list[bytes]:
    data = text.encode() if text else b""
    return [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary; with too little text to train one, the text itself."""
    import zstandard as zstd

    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, pieces, k=200, d=8).as_bytes()
    except zstd.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


class SizeDifference:
    """Compressed bytes saved by the good dictionary, per byte of text."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        import zstandard as zstd

        def compressor(content: bytes) -> zstd.ZstdCompressor:
            dictionary = zstd.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=3)
            return zstd.ZstdCompressor(dict_data=dictionary, write_content_size=False)

        self._good, self._bad = compressor(good), compressor(bad)

    def __call__(self, text: str | None) -> float:
        pieces = _pieces(text)
        saved = sum(len(self._bad.compress(p)) - len(self._good.compress(p)) for p in pieces)
        return saved / max(sum(map(len, pieces)), 1)


def _calibrate(difference: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic fit (Newton steps)."""
    x = np.column_stack([difference * 100, np.ones(len(difference))])
    beta, penalty = np.zeros(2), np.diag([1e-3, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (good - p)) - penalty @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(2), gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] * 100), float(beta[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 1000,
    sample_chars: int = 20_000,
) -> Model:
    """Learn from labelled texts; ``labels`` has the id and a 0/1 label."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).filter("good in (0, 1)")
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        share = counts.get(1, 0) / total if total else 0.5
        return Model(b"", b"", 0.0, math.log((share + 1e-3) / (1 - share + 1e-3)))
    chosen = [known.filter(F.col("good") == g).orderBy(F.xxhash64("id"), "id").limit(sample_rows) for g in (0, 1)]
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .filter(F.length("text") <= sample_chars)
        .join(F.broadcast(chosen[0].union(chosen[1])), "id")
        .dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id")
        .toPandas()
    )
    seen, unseen = sample.iloc[::2], sample.iloc[1::2]
    good, bad = (_dictionary(seen.text[seen.good == g].tolist()) for g in (1, 0))
    difference = unseen.text.map(SizeDifference(good, bad)).to_numpy(dtype=float)
    label = unseen.good.to_numpy(dtype=float)
    drawn = {g: max((label == g).sum(), 1) for g in (0, 1)}
    weight = np.where(label == 1, counts[1] / drawn[1], counts[0] / drawn[0]) * len(label) / total
    return Model(good, bad, *_calibrate(difference, label, weight))


def scorer(model: Model):
    """Pandas UDF: probability of the good label for each text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        difference = SizeDifference(model.good, model.bad) if model.good and model.bad else lambda text: 0.0
        for texts in batches:
            logit = model.slope * texts.map(difference).astype(float) + model.intercept
            yield 1 / (1 + np.exp(-logit.clip(-30, 30)))

    return score
