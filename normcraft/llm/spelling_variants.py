"""Grouping of the spelling variants in a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
A word whose near words include one that is much more frequent is a variant of it, and
following these links leads to the root of a group of spellings.

Near words are found with a bit-sliced index. Words are placed in lanes of 64; for every
lane, position and letter a 64-bit set tells which of its words have that letter there. A
word is matched with a whole lane at once: it is read letter by letter, while one set keeps
the words without an error so far, and three more, looked up at the same position, one
before or one behind, keep those with one letter replaced, missing or added.

A word only meets words with which it can share two thirds of its letters. Near words have
one first difference. It lies in the first, middle or last third, and the other two thirds
are equal, so every pair meets in exactly one group. Groups above ``BLOCK_WORDS`` words are
split: each block of them is indexed in a task of its own and matched with all the words.

Defined cases: words are compared by code point; null and short words are left out. Among
near words of equal frequency the first in code-point order counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normcraft.llm.expressions import ascii_lower
from normcraft.llm.groups import whole_groups
from normcraft.llm.storage import materialize

MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10
BLOCK_WORDS = 65_536
_LANE = 64
_ENTRIES = 250_000  # pairs of a word and a lane matched at a time


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of every text with its document; letters are A to Z and U+00C0 to U+00FF."""
    found = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(found).alias("word"))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words that are long and frequent enough, with their number ``n``."""
    return words.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _grouped(vocabulary: DataFrame) -> DataFrame:
    """Each word in the groups where its near words can be, with the place of the error.

    ``size`` is the length of a group's shorter words. A pair's first difference is at a
    position from ``low`` to before ``high``; all letters outside are part of the key.
    """
    sized = vocabulary.select("word", "n", F.explode(F.expr("array(length(word), length(word) - 1)")).alias("size")).filter("size > 0")
    cut = sized.withColumn("third", F.expr("(size + 1) div 3").cast("int"))
    thirds = F.expr("""inline(array(
        struct(0 AS low, third AS high, right(word, size - third) AS shared),
        struct(third AS low, size - third AS high, concat(left(word, third), '\n', right(word, third)) AS shared),
        struct(size - third AS low, size + 1 AS high, left(word, size - third) AS shared)
    ))""")
    return cut.select("word", "n", "size", thirds).select(
        "word", "n", "size", "low", "high", F.xxhash64("size", "low", "shared").alias("group")
    )


def _blocks(grouped: DataFrame) -> DataFrame:
    """Split large groups: a word is indexed in its own block and matched with every block."""
    large = materialize(
        grouped.groupBy("group").agg(F.count("*").alias("words")).filter(F.col("words") > BLOCK_WORDS), "large-word-groups"
    )
    blocks = F.coalesce(F.ceil(F.col("words") / BLOCK_WORDS), F.lit(1)).cast("int")
    spread = grouped.join(large, "group", "left").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    return spread.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "size", "group", "block", "low", "high", "n", "word", (own == F.col("block")).alias("indexed")
    )


class _Letters:
    """Letters of all words, read position by position."""

    def __init__(self, words: pa.Array) -> None:
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        known, self._codes = np.unique(codes, return_inverse=True)
        self.kinds = len(known)
        self.length = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._start = np.cumsum(self.length) - self.length

    def at(self, position: int, words: np.ndarray) -> np.ndarray:
        return self._codes[self._start[words] + position]


def _one_error(
    letters: _Letters, size: int, low: np.ndarray, high: np.ndarray, member: np.ndarray, lane_of: np.ndarray,
    bit: np.ndarray, word: np.ndarray, lane: np.ndarray,
) -> np.ndarray:
    """For each pair of a word and a lane, the set of the lane's words near to it.

    ``member``, ``lane_of`` and ``bit`` place the indexed words. Only pairs with at least
    one word of ``size`` letters count.
    """
    lanes = int(lane_of[-1]) + 1

    def index(position: int) -> np.ndarray:
        table = np.zeros(lanes * letters.kinds, np.uint64)
        has = letters.length[member] > position if position >= 0 else np.zeros(len(member), bool)
        np.add.at(table, lane_of[has] * letters.kinds + letters.at(position, member[has]), bit[has])
        return table

    short = np.zeros(lanes, np.uint64)
    np.add.at(short, lane_of, np.where(letters.length[member] == size, bit, np.uint64(0)))
    every = np.zeros(lanes, np.uint64)
    np.add.at(every, lane_of, bit)

    near = np.zeros(len(word), np.uint64)
    pairs = np.arange(len(word))
    equal = every[lane]
    replaced, missing, added = (np.zeros(len(word), np.uint64) for _ in range(3))
    before, here, behind = index(-1), index(0), index(1)
    for position in range(size + 1):
        may_differ = ((low[word] <= position) & (position < high[word])).astype(np.uint64)
        if position == size:  # only the longer words have a letter left
            done = letters.length[word] == size
            ending = (replaced & short[lane]) | ((added | equal * may_differ) & ~short[lane])
            near[pairs[done]] = ending[done]
            word, lane, pairs, may_differ = word[~done], lane[~done], pairs[~done], may_differ[~done]
            equal, missing = equal[~done], missing[~done]
        cell = lane * letters.kinds + letters.at(position, word)
        same = here[cell]
        first_error = equal & ~same * may_differ
        missing = (missing & before[cell]) | first_error
        if position < size:
            replaced = (replaced & same) | first_error
            added = (added | first_error) & behind[cell]
            equal = equal & same
            before, here, behind = here, behind, index(position + 2)
    near[pairs] = missing & short[lane]
    return near


def _near_in_groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Number of near words and the most frequent of them, for the words of whole groups.

    The groups share one ``size``; in each the words come by falling frequency.
    """
    words = table.column("word").combine_chunks()
    letters, size = _Letters(words), table.column("size")[0].as_py()
    low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
    keys = table.column("group").to_numpy(), table.column("block").to_numpy()
    new = np.concatenate([[True], np.logical_or(*(k[1:] != k[:-1] for k in keys))])
    group = np.cumsum(new) - 1
    member = np.flatnonzero(table.column("indexed").to_numpy())
    held = np.bincount(group[member], minlength=group[-1] + 1)
    place = np.arange(len(member)) - (np.cumsum(held) - held)[group[member]]
    lanes = -(-held // _LANE)
    first_lane = np.cumsum(lanes) - lanes
    lane_of = first_lane[group[member]] + place // _LANE
    bit = np.uint64(1) << (place % _LANE).astype(np.uint64)
    lane_start = np.searchsorted(lane_of, np.arange(lanes.sum()))

    asking = np.flatnonzero(np.bincount(group)[group] > 1)
    ends = np.cumsum(lanes[group[asking]])
    at = 0
    while at < len(asking):
        to = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _ENTRIES, "right")), at + 1)
        some = asking[at:to]
        number = lanes[group[some]]
        word = np.repeat(some, number)
        lane = first_lane[group[word]] + np.arange(len(word)) - np.repeat(np.cumsum(number) - number, number)
        at = to
        if not len(word):
            continue
        part = slice(*np.searchsorted(lane_of, [lane.min(), lane.max() + 1]))
        base = lane.min()
        near = _one_error(letters, size, low, high, member[part], lane_of[part] - base, bit[part], word, lane - base)
        hit = np.flatnonzero(near)
        if not len(hit):
            continue
        found, first = np.unique(word[hit], return_index=True)
        count = np.add.reduceat(np.bitwise_count(near[hit]).astype(np.int64), first)
        best = near[hit[first]]
        lowest = np.bitwise_count((best & (~best + np.uint64(1))) - np.uint64(1))
        form = member[lane_start[lane[hit[first]]] + lowest]
        yield pa.RecordBatch.from_arrays([
            words.take(pa.array(found)), pa.array(count),
            table.column("n").combine_chunks().take(pa.array(form)), words.take(pa.array(form)),
        ], ["word", "n_near", "near_n", "near_word"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` (word, n) with the number of near words and the most frequent one."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "size", "group", "block"):
            size = table.column("size").to_numpy()
            cuts = np.flatnonzero(np.diff(size, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield from _near_in_groups(table.slice(a, b - a))

    placed = _blocks(_grouped(vocabulary)).repartition("group", "block")
    ordered = placed.sortWithinPartitions("size", "group", "block", F.desc("n"), "word")
    found = ordered.mapInArrow(match, "word string, n_near long, near_n long, near_word string")
    none = vocabulary.selectExpr("word", "n", "0L AS n_near", "CAST(NULL AS struct<rank: bigint, word: string, n: bigint>) AS best")
    best = F.struct((-F.col("near_n")).alias("rank"), F.col("near_word").alias("word"), F.col("near_n").alias("n"))
    return none.union(found.select("word", F.lit(None).cast("long"), "n_near", best)).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )


def _roots(links: DataFrame) -> DataFrame:
    """The end of each word's chain of forms; every round doubles the steps taken."""
    reached = links
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = materialize(
            reached.join(onward, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "word-roots",
        )
        if reached.filter("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def group_variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Per distinct word its form, the root of its group, and the numbers behind them.

    ``words`` has one row per occurrence. A word's form is its most frequent near word, if
    that is at least ``ratio`` times as frequent; the root is the last of a chain of forms.
    """
    vocabulary = materialize(count_words(words, min_letters, min_count), "vocabulary")
    is_variant = F.col("best.n") >= ratio * F.col("n")
    judged = materialize(
        near_words(vocabulary).select(
            "word", F.when(is_variant, F.col("best.word")).alias("form"), "n", "n_near", F.when(is_variant, F.col("best.n")).alias("form_n")
        ),
        "word-forms",
    )
    roots = _roots(judged.filter("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
