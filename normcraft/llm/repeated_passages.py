"""Removal of long passages that occur more than once in the corpus.

A passage is repeated when a run of ``WINDOW`` words also starts somewhere else. In a
suffix tree of all texts these runs are the internal nodes at least that deep. The tree
is never built whole: suffixes are parted by a prefix, and only prefixes that can hold
deep nodes get a subtree.

1. Every run of ``WINDOW`` words has one anchor, the ``PREFIX`` words inside it with the
   least hash, so equal runs share their anchor. Neighbouring runs with the same anchor
   travel together as a stretch.
2. Stretches are counted by anchor prefix. A prefix that occurs once is a leaf, and its
   text is left alone. Two bitmaps of fixed size tell the next scan which prefixes occur
   again, and which of them with differing surroundings.
3. Stretches with equal words are repeated throughout. Those that share a prefix but
   differ get a subtree of their suffixes, and its internal nodes of ``WINDOW`` words or
   more give the maximal repeats.
4. A prefix with more than ``SUBTREE_STRETCHES`` differing stretches, such as the edge of
   a popular passage, is lengthened to the whole run. Each run is then a node of its own,
   and counting its leaves is an ordinary aggregation.

Defined cases: words are separated by ASCII white space and compared unchanged; a null or
short text loses nothing. Repeated rows are copies of each other, so all of their runs
are repeated. Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normcraft.llm import bitmap
from normcraft.llm.groups import whole_groups
from normcraft.llm.storage import materialize
from normcraft.llm.words import Words, gather, grams, mix, run_prints, slices, split_words

WINDOW = 35
PREFIX = 8
SUBTREE_STRETCHES = 5000
_POSITION = np.uint64(2**28 - 1)


def _least_of_run(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (size - span)], values[size - span:])


def stretches(words: Words) -> dict[str, np.ndarray]:
    """Text, first run, number of runs, anchor prefix and content of every stretch."""
    empty = np.zeros(0, np.int64)
    prefixes = grams(words.prints, PREFIX)
    if len(words.prints) < WINDOW:
        return dict.fromkeys(("text", "start", "runs", "prefix", "content"), empty)
    ranked = (mix(prefixes) & ~_POSITION) | np.arange(len(prefixes), dtype=np.uint64)
    anchor = (_least_of_run(ranked, WINDOW - PREFIX + 1) & _POSITION).astype(np.int64)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + WINDOW <= words.first[text + 1])
    if not len(inside):
        return dict.fromkeys(("text", "start", "runs", "prefix", "content"), empty)
    new = np.concatenate([[True], (anchor[inside[1:]] != anchor[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]])])
    at = np.flatnonzero(new)
    start, runs = inside[at], np.diff(np.append(at, len(inside)))
    content = run_prints(words.prints, start, runs + WINDOW - 1)
    return {
        "text": text[start], "start": start, "runs": runs,
        "prefix": prefixes[anchor[start]].view(np.int64), "content": content.view(np.int64),
    }


def _list_of(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, present: np.ndarray) -> pa.Array:
    """Array column of value ranges, null where not present."""
    lengths = np.where(present, lengths, 0)
    bounds = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), mask=np.append(~present, False))
    return pa.ListArray.from_arrays(bounds, pa.array(gather(values, starts, lengths)))


def _prefix_census(texts: DataFrame) -> DataFrame:
    """Prefixes that occur more than once, and whether their surroundings differ."""

    def census(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            found = stretches(split_words(rows.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(found["prefix"]), pa.array(found["content"])], ["prefix", "content"])

    counted = texts.select("text").mapInArrow(census, "prefix long, content long").groupBy("prefix").agg(
        F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most")
    )
    return materialize(counted.filter("n > 1").select("prefix", (F.col("least") != F.col("most")).alias("differ")), "repeated-prefixes")


def _candidates(texts: DataFrame, census: DataFrame) -> DataFrame:
    """Stretches whose prefix occurs again; with their words where surroundings differ."""
    spark = texts.sparkSession
    again = spark.sparkContext.broadcast(bitmap.build(census, "prefix"))
    differ = spark.sparkContext.broadcast(bitmap.build(census.filter("differ"), "prefix"))
    schema = "text_key long, start int, runs int, prefix long, content long, words array<long>"

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            words = split_words(rows.column("text"))
            found = stretches(words)
            kept = bitmap.contains(again.value, found["prefix"])
            found = {name: values[kept] for name, values in found.items()}
            yield pa.RecordBatch.from_arrays([
                rows.column("text_key").take(pa.array(found["text"])),
                pa.array((found["start"] - words.first[found["text"]]).astype(np.int32)),
                pa.array(found["runs"].astype(np.int32)), pa.array(found["prefix"]), pa.array(found["content"]),
                _list_of(words.prints.view(np.int64), found["start"], found["runs"] + WINDOW - 1, bitmap.contains(differ.value, found["prefix"])),
            ], ["text_key", "start", "runs", "prefix", "content", "words"])

    return materialize(texts.select("text_key", "text").mapInArrow(emit, schema), "repeat-candidates")


def maximal_repeats(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lengths of the repeats of at least ``WINDOW`` words in several word lists.

    The suffixes of all lists are sorted by ranking their first 1, 2, 4, ... words. Common
    prefixes of neighbours in that order are the internal nodes of the suffix tree; a suffix
    is repeated as far as its deepest node. A repeat inside a longer one that starts a word
    earlier is left out.
    """
    lists = np.diff(bounds)
    kinds, ranks = np.unique(words, return_inverse=True)
    ranks = np.insert(ranks, bounds[1:], len(kinds) + np.arange(len(lists)))  # every list ends in a mark of its own
    levels, depth = [ranks], 1
    while depth < lists.max(initial=0):
        later = np.append(ranks[depth:], np.full(min(depth, len(ranks)), -1)) + 1
        ranks = np.unique(ranks * (later.max() + 1) + later, return_inverse=True)[1]
        levels, depth = [*levels, ranks], depth * 2

    left = np.repeat(np.cumsum(lists + 1), lists + 1) - np.arange(len(ranks)) - 1  # words from here to the end of the list
    order = np.flatnonzero(left >= WINDOW)
    order = order[np.argsort(ranks[order])]
    one, other, shared = order[:-1], order[1:], np.zeros(max(len(order) - 1, 0), np.int64)
    for level in reversed(range(len(levels))):
        shared += (levels[level][one + shared] == levels[level][other + shared]) * 2**level
    length = np.zeros(len(left) + 1, np.int64)  # one more, for the position before the first
    length[order] = np.maximum(np.append(shared, 0), np.append(0, shared)) if len(order) else 0
    found = np.flatnonzero(length >= WINDOW)
    found = found[length[found - 1] <= length[found]]
    return found - np.searchsorted(np.cumsum(lists + 1), found, "right"), length[found]


def _subtrees(groups: DataFrame) -> DataFrame:
    """Repeated runs inside groups of stretches that share a prefix."""

    def deep_nodes(table: pa.Table) -> pa.RecordBatch:
        lists = table.column("words").combine_chunks()
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        at, length = maximal_repeats(lists.flatten().to_numpy(), bounds)
        owner = np.searchsorted(bounds, at, "right") - 1
        return pa.RecordBatch.from_arrays([
            table.column("text_key").combine_chunks().take(pa.array(owner)),
            pa.array((table.column("start").to_numpy()[owner] + at - bounds[owner]).astype(np.int32)),
            pa.array((length - WINDOW + 1).astype(np.int32)),
        ], ["text_key", "start", "runs"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, "prefix"):
            prefix = groups.column("prefix").to_numpy()
            cuts = [0, *np.flatnonzero(np.diff(prefix)) + 1, len(prefix)]
            at = 0
            for i in range(1, len(cuts)):  # several small groups make one tree
                if i + 1 == len(cuts) or cuts[i + 1] - at > SUBTREE_STRETCHES:
                    yield deep_nodes(groups.slice(at, cuts[i] - at))
                    at = cuts[i]

    placed = groups.repartition("prefix").sortWithinPartitions("prefix")
    return placed.select("prefix", "text_key", "start", "words").mapInArrow(build, "text_key long, start int, runs int")


def _lengthened(groups: DataFrame) -> DataFrame:
    """Repeated runs of oversized groups: every run is counted as a node of its own."""
    windows = groups.select(
        "text_key",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.col("runs")), lambda i: F.xxhash64("prefix", F.slice("words", i, WINDOW)))).alias("step", "node"),
        "start",
    )
    repeated = materialize(
        windows.groupBy("node").agg(F.count("*").alias("leaves")).filter("leaves > 1").drop("leaves"), "deep-nodes"
    )
    return windows.join(repeated, "node").select("text_key", (F.col("start") + F.col("step")).alias("start"), F.lit(1).alias("runs"))


def find_repeats(texts: DataFrame) -> DataFrame:
    """Per text key, the first words and numbers of its repeated runs.

    ``texts`` has ``text_key`` (equal for equal texts) and ``text``.
    """
    found = _candidates(texts, _prefix_census(texts))
    # Counts are stored before they are joined back: only a join of two plain shuffles can
    # split a stretch that a third of all rows may hold.
    equal = materialize(
        found.groupBy("prefix", "content").agg(F.count("*").alias("copies")).filter("copies > 1").drop("copies"),
        "equal-stretches",
    )
    whole = found.select("prefix", "content", "text_key", "start", "runs").join(equal, ["prefix", "content"]).select("text_key", "start", "runs")

    differing = materialize(
        found.filter("words is not null").groupBy("prefix", "content").agg(
            F.first("text_key").alias("text_key"), F.first("start").alias("start"),
            F.first("runs").alias("runs"), F.first("words").alias("words"),
        ),
        "differing-stretches",
    )
    # Only the few oversized prefixes are looked up, so the words are not shuffled for it.
    large = materialize(
        differing.groupBy("prefix").agg(F.count("*").alias("stretches")).filter(F.col("stretches") > SUBTREE_STRETCHES), "large-prefixes"
    )
    open_runs = _subtrees(differing.join(large, "prefix", "left_anti")).union(_lengthened(differing.join(large, "prefix", "left_semi")))
    return whole.union(open_runs).groupBy("text_key").agg(F.collect_set(F.struct("start", "runs")).alias("repeats"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without its repeated passages, words joined by one space."""
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    repeats = find_repeats(keyed)
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            totals, removed, kept = [], [], []
            for text, repeats in zip(rows.column("text"), rows.column("repeats")):
                words = text.as_py().encode().split() if text.is_valid else []
                totals.append(len(words))
                if repeats.is_valid:
                    start, runs = (repeats.values.field(name).to_numpy() for name in ("start", "runs"))
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + runs + WINDOW - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return keyed.join(repeats, "text_key", "left").select("doc_id", "text", "repeats").mapInArrow(
        cut, f"doc_id {id_type}, n_words long, n_removed long, kept_text string"
    )
