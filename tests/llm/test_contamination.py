"""Benchmark phrases against a plain search."""

import re

import pyarrow.parquet as pq
import pytest

from normcraft.llm import benchmark_index
from tests.llm.cases import as_sorted, frame, rows

TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return TOKEN.findall((text or "").translate(LOWER))


def _plain_search(made, items):
    phrases: dict[tuple, set[str]] = {}
    for item, text in items:
        words = _words(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1) if size else ():
            phrases.setdefault(tuple(words[k:k + size]), set()).add(str(item))
    result = []
    for i, text in made:
        words, hit, found = _words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for k in range(len(words) - size + 1):
                if names := phrases.get(tuple(words[k:k + size])):
                    found |= names
                    hit |= set(range(k, k + size))
        result.append((i, len(words), len(hit), sorted(found)))
    return result


@pytest.mark.parametrize("part_bytes", [16_000_000, 500])
def test_phrases_match_a_plain_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(benchmark_index, "PART_BYTES", part_bytes)
    made = rows(4, 150)
    items = [(k, text[40 * k % 300:][:130].upper()) for k, (_, text) in enumerate(made[:40])]
    items += [(90, None), (91, ""), (92, "w1, w2"), (92, "w1, w2")]
    found = benchmark_index.find_contamination(frame(spark, made), frame(spark, items, "item_id long, text string"))
    assert as_sorted(found.select("doc_id", "n_words", "n_hit", "items").collect()) == as_sorted(_plain_search(made, items))


def test_proximity_allows_words_off_their_place(spark):
    phrase = "a b c d e f g h i j"
    docs = frame(spark, [(1, phrase), (2, "a b c d X e f g h i j"), (3, "j i h g f e d c b a"), (4, "a b c d e")])
    found = benchmark_index.find_contamination(docs, frame(spark, [(7, phrase)], "item_id long, text string"), slack=1)
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {
        1: (["7"], ["7"]), 2: ([], ["7"]), 3: ([], []), 4: ([], [])
    }


def test_clean_documents_stay(spark):
    docs = frame(spark, [(1, "a b c"), (None, "a b c"), (1, "d e f"), (2, None)])
    kept = benchmark_index.keep_clean(docs, frame(spark, [(7, "b c")], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert as_sorted(kept.select("doc_id", "text").collect()) == as_sorted([(1, "d e f"), (2, None)])
    assert benchmark_index.find_contamination(frame(spark, []), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_index_is_stored_in_small_row_groups(spark):
    """A task that reads the index must not hold all segments of a large file at once."""
    words = "array_join(transform(sequence(1, 60000), n -> hex(xxhash64(id, n))), ' ')"
    docs = spark.range(0, 40, 1, 1).selectExpr("id AS doc_id", f"{words} AS text")
    found = benchmark_index.find_contamination(docs, spark.createDataFrame([("q", "no such phrase")], "item_id string, text string"))
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in found.inputFiles()]
    sizes = [m.row_group(i).total_byte_size for m in files for i in range(m.num_row_groups)]
    assert sum(sizes) > 25_000_000 and max(sizes) < 20_000_000
