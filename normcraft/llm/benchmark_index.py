"""Benchmark contamination found through a positional inverted index.

The training texts are indexed once: each segment, a bounded run of documents, stores
for every term the ascending positions where it occurs. The index is a table in the
shared folder, so further benchmarks can be searched without reading the texts again.

A benchmark phrase is found by intersecting position lists, each shifted by the term's
place in the phrase, beginning with the rarest term of the segment; most phrases end at
once because that term is absent. With a tolerance the same lists give proximity
matches, whose terms stand near their places.

Benchmarks travel to the tasks in parts of at most ``PART_BYTES`` of text; a larger
benchmark is searched part by part and the results of a document are merged.

Defined cases: null and wordless texts have no words, no hits and no items; a benchmark
item without words never occurs. Every row of the documents gives one row, repeated rows
included. An empty benchmark leaves all documents clean. Only the ids and texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normcraft.llm.storage import materialize
from normcraft.llm.words import byte_table, slices, split_words

WINDOW = 10
PART_BYTES = 16_000_000
SEGMENT_BYTES = 1_000_000

# Postings are long arrays, so a task holds few rows of the index at a time: Parquet looks
# at the size of a row group after every segment, not only after a hundred.
STORED_IN = {"parquet.block.size": "16777216", "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}

# A word is a run of digits, ASCII letters and any characters beyond ASCII.
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
SEPARATORS = ~byte_table(_WORD_BYTES)
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_LONGS, _INTS = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())


def build(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index segments: documents with their first positions, terms and postings."""
    schema = T.StructType([
        T.StructField("doc_ids", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("doc_starts", _INTS),
        T.StructField("terms", _LONGS),
        T.StructField("term_starts", _INTS),
        T.StructField("positions", _INTS),
    ])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SEGMENT_BYTES):
            words = split_words(rows.column("text"), SEPARATORS, FOLD)
            terms = words.prints.view(np.int64)
            positions = np.argsort(terms, kind="stable").astype(np.int32)
            ordered = terms[positions]
            starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
            bounds = np.append(starts, len(ordered)).astype(np.int32)
            columns = [rows.column("id"), words.first.astype(np.int32), ordered[starts], bounds, positions]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns], schema.names
            )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(index, schema)


@dataclass(frozen=True)
class Phrases:
    """Benchmark phrases of one length: rows of term numbers, and the item of each."""

    terms: np.ndarray
    places: np.ndarray
    items: np.ndarray

    @property
    def size(self) -> int:
        return self.places.shape[1]


def phrases_of(items: pa.Table, window: int = WINDOW) -> list[Phrases]:
    """The windows of every item, by length; a shorter item is one phrase."""
    words = split_words(items.column("text").combine_chunks(), SEPARATORS, FOLD)
    by_size: dict[int, list[tuple[np.ndarray, int]]] = {}
    for row in range(len(items)):
        prints = words.prints[words.first[row]:words.first[row + 1]].view(np.int64)
        size = min(window, len(prints))
        if size:
            by_size.setdefault(size, []).append((np.lib.stride_tricks.sliding_window_view(prints, size), row))
    found = []
    for windows in by_size.values():
        stacked = np.concatenate([w for w, _ in windows])
        terms, places = np.unique(stacked, return_inverse=True)
        found.append(Phrases(terms, places.reshape(stacked.shape), np.repeat([r for _, r in windows], [len(w) for w, _ in windows])))
    return found


class Segment:
    """One stored segment, ready for searching."""

    def __init__(self, doc_starts: np.ndarray, terms: np.ndarray, term_starts: np.ndarray, positions: np.ndarray) -> None:
        self.doc_starts, self.terms, self.term_starts, self.positions = doc_starts, terms, term_starts, positions

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, "right") - 1

    def search(self, phrases: Phrases, slack: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """Item and start positions of each phrase that occurs.

        With ``slack``, every term may stand that many words off its place, and the
        starts are where the phrase would begin by its rarest term.
        """
        at = np.minimum(np.searchsorted(self.terms, phrases.terms), max(len(self.terms) - 1, 0))
        known = self.terms[at] == phrases.terms if len(self.terms) else np.zeros(len(at), bool)
        counts = np.where(known, self.term_starts[at + 1] - self.term_starts[at], 0) if len(self.terms) else np.zeros(len(at), int)
        for row in np.flatnonzero(known[phrases.places].all(axis=1)):
            places = phrases.places[row]
            order = np.argsort(counts[places], kind="stable")
            starts = None
            for offset in order:
                term = at[places[offset]]
                shifted = self.positions[self.term_starts[term]:self.term_starts[term + 1]] - offset
                if starts is None:
                    starts = shifted
                    continue
                near = np.searchsorted(shifted, starts - slack)
                starts = starts[(near < len(shifted)) & (shifted[np.minimum(near, len(shifted) - 1)] <= starts + slack)]
                if not len(starts):
                    break
            starts = starts[(starts >= 0) & (starts + phrases.size <= self.doc_starts[-1])]
            starts = starts[self.doc_of(starts) == self.doc_of(starts + phrases.size - 1)]
            if len(starts):
                yield int(phrases.items[row]), starts


def _search_part(index: DataFrame, items: pa.Table, window: int, slack: int) -> DataFrame:
    """One row per document: its number in the segment, hit spans and items found."""
    id_type = index.schema["doc_ids"].dataType.elementType
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("ordinal", T.IntegerType()),
        T.StructField("doc_id", id_type), T.StructField("n_words", T.LongType()),
        T.StructField("hit_starts", _INTS), T.StructField("hit_ends", _INTS),
        T.StructField("items", T.ArrayType(T.StringType())), T.StructField("near_items", T.ArrayType(T.StringType())),
    ])
    shared = index.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = shared.value.column("item_id").to_pylist(), phrases_of(shared.value, window)
        for batch in batches:
            for row in range(len(batch)):
                stored = {name: batch.column(name)[row].values for name in batch.schema.names if name != "segment"}
                ids = stored.pop("doc_ids")
                segment = Segment(**{name: values.to_numpy(zero_copy_only=False) for name, values in stored.items()})
                count = len(ids)
                hit = np.zeros(segment.doc_starts[-1] + 1, np.int32)
                exact: list[set[str]] = [set() for _ in range(count)]
                close: list[set[str]] = [set() for _ in range(count)]
                for phrases in queries:
                    for item, starts in segment.search(phrases):
                        np.add.at(hit, starts, 1)
                        np.add.at(hit, starts + phrases.size, -1)
                        for doc in np.unique(segment.doc_of(starts)):
                            exact[doc].add(str(names[item]))
                    if slack:
                        for item, starts in segment.search(phrases, slack):
                            for doc in np.unique(segment.doc_of(starts)):
                                close[doc].add(str(names[item]))
                covered = np.cumsum(hit)[:-1] > 0
                edge = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
                opens, closes = np.zeros(len(covered) + 1, bool), np.zeros(len(covered) + 1, bool)
                opens[edge == 1], closes[edge == -1] = True, True
                inner = segment.doc_starts[(segment.doc_starts > 0) & (segment.doc_starts < len(covered))]
                inner = inner[covered[inner] & covered[inner - 1]]  # hits of two documents that touch
                opens[inner] = closes[inner] = True
                begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
                doc = segment.doc_of(begin)
                bounds = pa.array(np.searchsorted(doc, np.arange(count + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(count, batch.column("segment")[row].as_py())),
                    pa.array(np.arange(count, dtype=np.int32)),
                    ids,
                    pa.array(np.diff(segment.doc_starts).astype(np.int64)),
                    pa.ListArray.from_arrays(bounds, pa.array((begin - segment.doc_starts[doc]).astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array((end - segment.doc_starts[doc]).astype(np.int32))),
                    pa.array([sorted(names) for names in exact], pa.list_(pa.string())),
                    pa.array([sorted(names) for names in close], pa.list_(pa.string())),
                ], schema.names)

    return index.withColumn("segment", F.monotonically_increasing_id()).mapInArrow(search, schema)


def search(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = 0,
    item_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """Documents with the spans (in words) that benchmark phrases cover, and their items."""
    items = benchmark.select(
        F.col(item_col).alias("item_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = size // PART_BYTES + 1
    of_part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    if parts == 1:
        merged = _search_part(index, items.toArrow(), window, slack)
    else:  # one part after the other, so neither the driver nor a task holds more than one
        found = [
            materialize(_search_part(index, items.filter(of_part == p).toArrow(), window, slack), "benchmark-part")
            for p in range(parts)
        ]
        rows = found[0]
        for more in found[1:]:
            rows = rows.union(more)
        merged = rows.groupBy("segment", "ordinal").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("hit_starts", "hit_ends", "items", "near_items")],
        )
    spans = F.array_sort(F.arrays_zip(F.col("hit_starts").alias("start"), F.col("hit_ends").alias("end")))
    counted = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["end"]).alias("end"),
            (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    return merged.withColumn("spans", spans).select(
        "doc_id", "n_words", counted.alias("n_hit"), "spans",
        F.array_sort(F.array_distinct("items")).alias("items"),
        F.array_sort(F.array_distinct("near_items")).alias("near_items"),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, slack: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index the documents, store the index and search it for the benchmark."""
    return search(materialize(build(docs, id_col, text_col), "positional-index", STORED_IN), benchmark, slack=slack)


def keep_clean(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of the documents without any benchmark phrase."""
    keyed = docs.withColumn("_row_key", F.xxhash64(text_col, id_col))
    leaks = find_contamination(keyed, benchmark, id_col="_row_key", text_col=text_col).filter("n_hit > 0")
    return keyed.join(leaks.select(F.col("doc_id").alias("_row_key")), "_row_key", "left_anti").drop("_row_key")
