"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Candidates come from a MinHash LSH forest. Each text has a label of hash minima in every
tree; texts with a common prefix of the label meet in a node of that tree's trie. The
matched prefix starts at full depth and is shortened until a pair at the threshold meets
in some tree with the wanted recall.

Texts that meet, directly or through others, form a cluster. Inside it every pair is
verified exactly, by counting common n-grams; clusters are compared block by block, so
memory stays bounded and only sums per text leave a task, never the pairs.

Copies count as one text with a weight: a text with a million copies is compared once.

Defined cases: words are separated by ASCII white space and compared unchanged; a text of
fewer words than an n-gram is one n-gram. Null and wordless texts are similar to nothing
and form classes of their own. Rows are returned once each, repeated rows included. Only
the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normcraft.llm import bitmap
from normcraft.llm.components import components
from normcraft.llm.storage import materialize
from normcraft.llm.words import Words, grams, mix, run_prints, slices, split_words

SHINGLE = 5
THRESHOLD = 0.8
TREES = 20
FULL_DEPTH = 8
RECALL = 0.999
BLOCK_TEXTS = 256


def matched_depth(threshold: float, recall: float, trees: int = TREES, depth: int = FULL_DEPTH) -> int:
    """Longest label prefix at which pairs at the threshold still meet often enough."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """N-gram fingerprints of all texts, and where each text's begin."""
    count = np.diff(words.first)
    full = grams(words.prints, SHINGLE)
    number = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(number)])
    at = np.repeat(words.first[:-1] - first[:-1], number) + np.arange(first[-1])
    found = full[np.minimum(at, max(len(full) - 1, 0))] if len(full) else np.zeros(first[-1], np.uint64)
    for row in np.flatnonzero((count > 0) & (count < SHINGLE)):
        found[first[row]] = grams(words.prints[words.first[row]:words.first[row + 1]], int(count[row]))[0]
    return found, first


def _text_keys(words: Words) -> np.ndarray:
    """Fingerprint of each text's words in their order."""
    return run_prints(words.prints, words.first[:-1], np.diff(words.first)).view(np.int64)


def _node_keys(found: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """Per text with n-grams, the trie node it reaches in every tree."""
    begin = first[:-1][np.diff(first) > 0]
    nodes = np.zeros((len(begin), TREES), np.uint64)
    if len(begin):
        seeds = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64)) | np.uint64(1)
        for i, seed in enumerate(seeds):
            tree = i // depth
            nodes[:, tree] = mix(nodes[:, tree] + np.minimum.reduceat(found * seed, begin) + np.uint64(tree))
    return nodes.view(np.int64)


def _sketch(docs: DataFrame, depth: int) -> DataFrame:
    """Text key and trie nodes of every document; both null without words."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            words = split_words(rows.column("text"))
            found, first = shingles(words)
            empty = np.diff(first) == 0
            bounds = np.concatenate([[0], np.cumsum(~empty) * TREES]).astype(np.int32)
            nodes = pa.ListArray.from_arrays(pa.array(bounds), pa.array(_node_keys(found, first, depth).ravel()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("row_key"), pa.array(_text_keys(words), mask=empty), nodes],
                ["doc_id", "row_key", "text_key", "nodes"],
            )

    return docs.mapInArrow(sketch, f"doc_id {id_type}, row_key long, text_key long, nodes array<long>")


def _shingle_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Sorted n-gram sets of the chosen texts, each from the row that stands for it.

    A bitmap keeps the other rows from being shuffled; the join drops what it lets through.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap.build(chosen, "row_key"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            rows = rows.filter(pa.array(bitmap.contains(wanted.value, rows.column("row_key").to_numpy())))
            found, first = shingles(split_words(rows.column("text")))
            unique = [np.unique(found[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            bounds = np.concatenate([[0], np.cumsum([len(u) for u in unique])]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int64), *unique])
            yield pa.RecordBatch.from_arrays(
                [rows.column("row_key"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))], ["row_key", "grams"]
            )

    return docs.select("row_key", "text").mapInArrow(sets, "row_key long, grams array<long>").join(chosen, "row_key")


def common_grams(values: np.ndarray, bounds: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Matrix of the numbers of n-grams that each two sets share."""
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.zeros(0, bool)
    holders = np.diff(np.append(np.flatnonzero(new), len(values)))
    shared = np.repeat(holders > 1, holders)
    column, owner = (np.cumsum(new) - 1)[shared], owner[shared]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    total = np.zeros((count, count), np.int64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        low, high = np.searchsorted(column, [at, at + columns])
        has = np.zeros((count, columns), np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        total += (has @ has.T).astype(np.int64)  # at most 4096 a step: exact in single precision
    return total


def _least_reachable(linked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each text the least key of the texts it is linked to, directly or through others."""
    label = keys.copy()
    while True:
        best = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        best = np.minimum(label, best)
        if (best == label).all():
            return label
        label = best


def _verify(sets: DataFrame, threshold: float) -> DataFrame:
    """Per text and pair of blocks: weight of its similar texts, and the least of them."""

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        _, one_each = np.unique(group.column("text_key").to_numpy(), return_index=True)  # a repeated row comes twice
        group = group.take(pa.array(one_each))
        lists = group.column("grams").combine_chunks()
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        common, size = common_grams(lists.flatten().to_numpy(), bounds), np.diff(bounds)
        linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        block, keys = group.column("block").to_numpy(), group.column("text_key").to_numpy()
        if group.column("i")[0] != group.column("j")[0]:
            linked &= block[:, None] != block[None, :]  # pairs inside one block have a group of their own
        links = linked @ group.column("copies").to_numpy()
        some = links > 0
        if not some.any():
            return None
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[some]), pa.array(links[some]), pa.array(_least_reachable(linked, keys)[some])],
            ["text_key", "links", "least"],
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            *groups, held = _runs(held)
            yield from filter(None, map(compare, groups))
        if held is not None and len(held):
            if last := compare(held):
                yield last

    own = F.pmod(F.xxhash64("text_key"), "blocks").cast("int")
    pairs = sets.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = pairs.select(
        "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "text_key", "copies", "grams",
    )
    placed = keyed.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
    return placed.mapInArrow(verify, "text_key long, links long, least long")


def _runs(table: pa.Table) -> list[pa.Table]:
    """Runs of rows with the same cluster and blocks; at least one, maybe empty."""
    keys = np.column_stack([table.column(c).to_numpy() for c in ("cluster", "i", "j")])
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    return [table.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(table)])]


def row_key(id_col: str, text_col: str) -> Column:
    """Hash of a row's text and id; rows equal in both are copies of one row."""
    return F.xxhash64(text_col, id_col)


def find_similar(
    docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document its class (the least id in it) and the number of similar documents.

    ``stays`` marks the one document that represents the class.
    """
    docs = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row_key")
    )
    sketches = materialize(_sketch(docs, matched_depth(threshold, recall)), "sketches")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    texts = sketches.filter("text_key is not null").groupBy("text_key").agg(
        F.count("*").alias("copies"), F.min(place).alias("place")
    )
    members = sketches.select("text_key", F.explode("nodes").alias("node")).distinct()
    nodes = materialize(
        members.groupBy("node").agg(F.min("text_key").alias("least"), F.count("*").alias("n")).filter("n > 1"), "shared-nodes"
    )
    meetings = members.join(nodes, "node").select(F.col("text_key").alias("a"), F.col("least").alias("b"))
    found = components(meetings)
    clusters = found.union(found.select("component", "component").distinct()).toDF("text_key", "cluster")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    chosen = materialize(
        clusters.join(blocks, "cluster").join(texts, "text_key")
        .select("text_key", "cluster", "blocks", "copies", F.col("place.row_key").alias("row_key")),
        "cluster-texts",
    )

    verified = materialize(_verify(_shingle_sets(docs, chosen), threshold), "verified-links")
    links = verified.groupBy("text_key").agg(F.sum("links").alias("links"))
    classes = components(verified.select(F.col("text_key").alias("a"), F.col("least").alias("b"))).toDF("text_key", "component")
    labelled = texts.join(links, "text_key", "left").join(classes, "text_key", "left").select(
        "text_key", "place", F.coalesce("component", "text_key").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    first = labelled.groupBy("component").agg(F.min("place").alias("first"))
    by_text = labelled.join(first, "component").select("text_key", "first", "n_links")
    return sketches.join(by_text, "text_key", "left").select(
        "doc_id", "row_key",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("row_key") == F.col("first.row_key"), F.lit(True)).alias("stays"),
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of one document of every class of similar texts."""
    staying = find_similar(docs, id_col=id_col, text_col=text_col).filter("stays").select(F.col("row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", row_key(id_col, text_col))
    return keyed.join(staying, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")
