"""Language identification word by word, for texts that may switch between languages.

A linear-chain conditional random field labels the words of a text. The features of a word
are its n-grams of 2 to 4 bytes, which at its edges are its affixes, and the word itself if
the lexicon has it. Learned transitions say how readily a text switches. Forward-backward
gives the probability of every language for every word; a text's language is the one with
the highest mean.

The field learns from a bounded sample: ``sample_rows`` texts of each language, the ones
with the least hash of their id, of at most ``sample_chars`` characters. Texts in one
language never switch, so their words are dealt out in pieces of ``PIECE_WORDS`` and the
pieces shuffled. Whole texts are labelled.

A chain of words is a product of small matrices. It is cut into stretches of equal length
that advance together, so a text of a million words costs no more than many short ones.

Defined cases: a null text, or one without a letter, is ``und`` with score 0, and so is
every text if nothing was learned. Rows without a language are not learned from. Repeated
rows get equal results. Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normcraft.llm.words import byte_table, slices, split_words

UNKNOWN = "und"
SIZES = (2, 3, 4)
BUCKET_BITS = 15
LEXICON_COUNT = 5  # a word of the lexicon occurs this often in the sample
PIECE_WORDS = 15
EPOCHS = 25
RATE = 0.15
_SCALE = 2**12  # weights are whole numbers, so sums do not depend on the order of texts
_SPACE = ord(" ")
_FOLD = np.full(256, _SPACE, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[list(range(65, 91)) + list(range(97, 123))] = list(range(97, 123)) * 2


@dataclass(frozen=True)
class Model:
    """Languages, n-gram weights (a row for each bucket), lexicon with weights, transitions."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    words: np.ndarray
    move: np.ndarray


@dataclass(frozen=True)
class Features:
    """Words of several texts: bucket of every n-gram by size and place, and word prints.

    The n-grams of word i start from ``start[i]`` to before ``end[i]``; bucket 0 has none.
    """

    buckets: list[np.ndarray]
    start: np.ndarray
    end: np.ndarray
    prints: np.ndarray
    first: np.ndarray


def features(texts: pa.Array) -> Features:
    nothing, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, space)
    words = split_words(spaced, byte_table(b" "), _FOLD)
    data = np.concatenate([[_SPACE], words.data, np.full(max(SIZES), _SPACE)]).astype(np.uint32)
    letter, length = data != _SPACE, len(words.data)
    buckets, value, inside = [], data[:length], np.ones(length, bool)
    for size in range(2, max(SIZES) + 1):
        value = value * np.uint32(257) + data[size - 1:size - 1 + length]
        if size > 2:
            inside = inside & letter[size - 2:size - 2 + length]
        if size in SIZES:
            mixed = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            table = np.uint32(len(buckets) << BUCKET_BITS)
            buckets.append(np.where(inside, mixed + table + np.uint32(1), 0).astype(np.int64))
    return Features(buckets, words.start, words.end + 1, words.prints, words.first)


def _sweep(steps: np.ndarray) -> np.ndarray:
    """Row vectors v[t] = v[t - 1] @ steps[t], each summing to 1, from an even start."""
    count, kinds = len(steps), steps.shape[1]
    width = max(int(np.sqrt(count)), 1)
    rows = -(-count // width)
    filler = np.broadcast_to(np.eye(kinds), (rows * width - count, kinds, kinds))
    steps = np.concatenate([steps, filler]).reshape(rows, width, kinds, kinds)
    product = steps[:, 0]
    for i in range(1, width):
        product = product @ steps[:, i]
        product = product / product.sum(axis=(1, 2), keepdims=True)
    reached = np.full((rows, 1, kinds), 1 / kinds)
    for row in range(1, rows):
        onward = reached[row - 1] @ product[row - 1]
        reached[row] = onward / onward.sum()
    found = np.empty((rows, width, kinds))
    for i in range(width):
        reached = reached @ steps[:, i]
        reached = reached / reached.sum(axis=2, keepdims=True)
        found[:, i] = reached[:, 0]
    return found.reshape(-1, kinds)[:count]


def forward_backward(scores: np.ndarray, move: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and of each pair of labels with the word before.

    ``scores`` are logarithms, ``move`` the transition factors; ``begins`` marks the first
    word of each text, which knows nothing of the word before.
    """
    if not len(scores):
        return scores, np.zeros((0, *move.shape))
    own = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))
    steps = np.where(begins[:, None, None], 1.0, move[None]) * own[:, None, :]
    ahead = _sweep(steps)
    even = np.full((1, len(move)), 1 / len(move))
    back = np.concatenate([_sweep(steps[:0:-1].transpose(0, 2, 1))[::-1], even]) if len(steps) > 1 else even
    single = ahead * back
    pairs = np.concatenate([even, ahead[:-1]])[:, :, None] * steps * back[:, None, :]
    return single / single.sum(axis=1, keepdims=True), pairs / pairs.sum(axis=(1, 2), keepdims=True)


def _word_scores(model: Model, found: Features) -> np.ndarray:
    """Sum of the weights of each word's features."""
    total = np.zeros((len(found.buckets[0]) + 1, len(model.languages)), np.int64)
    each = sum(model.grams[bucket] for bucket in found.buckets)
    np.cumsum(each, axis=0, out=total[1:])
    scores = total[np.minimum(found.end, len(each))] - total[found.start]
    if len(model.lexicon):
        at = np.minimum(np.searchsorted(model.lexicon, found.prints), len(model.lexicon) - 1)
        scores += np.where((model.lexicon[at] == found.prints)[:, None], model.words[at], 0)
    return scores / _SCALE


def learn(texts: list[str], languages: list[str], seed: int = 0) -> Model:
    """Fit the field to texts in a known language by gradient ascent on its likelihood."""
    known = sorted(set(languages))
    kinds = len(known)
    found = features(pa.array(texts, pa.string()))
    label = np.repeat([known.index(lang) for lang in languages], np.diff(found.first)).astype(np.int64)
    lexicon, place, count = np.unique(found.prints, return_inverse=True, return_counts=True)
    frequent = count >= LEXICON_COUNT
    buckets = (len(SIZES) << BUCKET_BITS) + 1
    entry = np.where(frequent, np.cumsum(frequent) - 1 + buckets, 0)[place]

    # Every feature of every word as (feature, word); feature 0 stands for none.
    span = found.end - found.start
    owner = np.repeat(np.arange(len(label)), span)
    at = np.repeat(found.start - (np.cumsum(span) - span), span) + np.arange(len(owner))
    padded = [np.append(bucket, 0)[np.minimum(at, len(bucket))] for bucket in found.buckets]
    feature = np.concatenate([*padded, entry])
    owner = np.concatenate([*[owner] * len(SIZES), np.arange(len(label))])
    feature, owner = feature[feature > 0], owner[feature > 0]

    piece = np.arange(len(label)) // PIECE_WORDS
    order = np.argsort(np.random.default_rng(seed).permutation(piece[-1] + 1 if len(piece) else 0)[piece], kind="stable")
    begins = np.arange(len(order)) == 0
    truth = np.eye(kinds)[label]
    moves = truth[order][:-1].T @ truth[order][1:]
    weights, transitions = np.zeros((buckets + frequent.sum(), kinds)), np.zeros((kinds, kinds))
    seen, seen_moves = np.full(weights.shape, 1e-6), np.full(transitions.shape, 1e-6)
    for _ in range(EPOCHS if len(label) else 0):
        scores = np.stack([np.bincount(owner, weights[feature, k], len(label)) for k in range(kinds)], axis=1)
        single, pairs = forward_backward(scores[order], np.exp(transitions), begins)
        miss = truth.copy()
        miss[order] -= single
        slope = np.stack([np.bincount(feature, miss[owner, k], len(weights)) for k in range(kinds)], axis=1)
        seen += slope**2
        weights += RATE * slope / np.sqrt(seen)
        slope_moves = moves - pairs[1:].sum(axis=0)
        seen_moves += slope_moves**2
        transitions += RATE * slope_moves / np.sqrt(seen_moves)
    whole = np.rint(weights * _SCALE).astype(np.int32)
    return Model(known, whole[:buckets], lexicon[frequent], whole[buckets:], np.exp(transitions))


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 150,
    sample_chars: int = 20_000,
) -> Model:
    """Learn from the documents that have a language."""
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    usable = known.filter("lang IS NOT NULL").filter(F.length("text").between(1, sample_chars))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = usable.select("id", "lang").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= sample_rows)
    sample = usable.join(F.broadcast(chosen.drop("place").distinct()), ["id", "lang"]).dropDuplicates(["id", "lang"])
    table = sample.orderBy("lang", F.xxhash64("id"), "id").select("text", "lang").toPandas()
    return learn(table["text"].tolist(), table["lang"].tolist())


def label_words(model: Model, texts: pa.Array) -> pa.RecordBatch:
    """Language and score of each text, and its runs of words in one language."""
    found = features(texts)
    begins = np.zeros(len(found.start), bool)
    begins[found.first[:-1][np.diff(found.first) > 0]] = True
    single, _ = forward_backward(_word_scores(model, found), model.move, begins)
    total = np.concatenate([np.zeros((1, single.shape[1])), np.cumsum(np.rint(single * 2**20), axis=0)])
    share = (total[found.first[1:]] - total[found.first[:-1]]) / np.maximum(np.diff(found.first), 1)[:, None] / 2**20
    languages = pa.array(model.languages, pa.string())

    best = single.argmax(axis=1)
    first = np.flatnonzero(begins | (np.diff(best, prepend=-1) != 0))
    text = np.searchsorted(found.first, first, "right") - 1
    runs = pa.StructArray.from_arrays(
        [languages.take(pa.array(best[first])), pa.array(np.diff(np.append(first, len(best))))], ["lang", "words"]
    )
    bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [languages.take(pa.array(share.argmax(axis=1))), pa.array(share.max(axis=1)), pa.ListArray.from_arrays(pa.array(bounds), runs)],
        ["lang", "score", "runs"],
    )


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its language, the mean probability of that, and the runs of languages.

    ``runs`` lists the languages in order with their number of words; a word is a run of
    letters.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    runs = "array<struct<lang: string, words: bigint>>"
    if not model.languages:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().cast(runs).alias("runs"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = label_words(shared.value, rows.column("text"))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("has_letter"), *found.columns], ["doc_id", "has_letter", *found.schema.names]
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = texts.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(
        label, f"doc_id {id_type}, has_letter boolean, lang string, score double, runs {runs}"
    )
    return found.select(
        "doc_id", F.when(F.col("has_letter"), F.col("lang")).otherwise(UNKNOWN).alias("lang"),
        F.when(F.col("has_letter"), F.round("score", 6)).otherwise(0.0).alias("score"),
        F.when(F.col("has_letter"), F.col("runs")).otherwise(F.array().cast(runs)).alias("runs"),
    )
