"""Near-equal shards, and archives that read back what was written."""

import base64
import gzip
import hashlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from normcraft.llm import histogram_shards, warc
from tests.llm.cases import as_sorted, frame, rows


@pytest.mark.parametrize("part_bytes", [64_000_000, 20_000])
def test_shards_are_even_and_slots_gapless(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(histogram_shards, "PART_BYTES", part_bytes)
    made = [r for r in rows(8, 400) if len(r[1] or "") < 5000] + [(5000 + i, "the same text") for i in range(300)]
    docs = frame(spark, made)
    placed = histogram_shards.shard(docs, 8).withColumn("bytes", histogram_shards.size_of(F.col("text"))).toPandas()
    assert len(placed) == len(made) and set(docs.columns) < set(placed.columns)
    largest = placed.bytes.max()
    assert (placed.groupby("shard").bytes.sum() - placed.bytes.sum() / 8).abs().max() <= 2 * largest
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard").slot)


@pytest.mark.parametrize("part_bytes", [64_000_000, 3_000])
def test_equal_texts_share_a_shard(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(histogram_shards, "PART_BYTES", part_bytes)
    texts = [f"text {group} " * (1 + group % 7) for group in range(1000) for _ in range(1 + group % 15)]
    placed = histogram_shards.shard(frame(spark, list(enumerate(texts))), 40).toPandas()
    assert (placed.groupby("text").shard.nunique() == 1).all() and len(placed) == len(texts)
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard").slot)
    size = placed.text.str.len() + 16
    largest = size.groupby(placed.text).sum().max()
    assert (size.groupby(placed.shard).sum() - size.sum() / 40).abs().max() <= 1.1 * largest


def test_a_text_that_fills_several_shards_is_parted(spark):
    made = [(i, "the same text") for i in range(900)] + [(1000 + i, f"other {i}") for i in range(100)]
    placed = histogram_shards.shard(frame(spark, made), 10).toPandas()
    assert placed.groupby("shard").size().between(60, 140).all()


def test_fewer_rows_than_shards(spark):
    assert histogram_shards.shard(frame(spark, []), 4).count() == 0
    few = histogram_shards.shard(frame(spark, [(1, None), (2, "a")]), 4).collect()
    assert len(few) == 2 and all(0 <= r.shard < 4 for r in few)


# Made-up pages: shared payloads, blank lines inside a payload, missing values.
PAGES = [
    (1, "http://a.example.org/x?q=1#f", "<p>one</p>"), (2, "http://b.example.org/", "<p>one</p>"), (3, None, None),
    (4, "http://a.example.org/x?q=1", "é\r\n\r\nWARC/1.1\r\n\r\n"), (5, "https://ü.org/%41 b\tc", ""), (6, "plain", "<p>one</p>"),
]


def _archived(spark, pages):
    return warc.build_index(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string")))


def test_pages_read_back_with_revisits(spark):
    found = warc.read_all(_archived(spark, PAGES)).drop("url").collect()
    table = pd.DataFrame(PAGES, columns=["id", "url", "html"]).assign(html=lambda t: t.html.map(lambda h: (h or "").encode()))
    holder = table.groupby("html").id.max()
    assert as_sorted(found) == as_sorted([
        (str(i), len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
         "response" if holder[html] == i else "revisit", None if holder[html] == i else str(holder[html]))
        for i, html in zip(table.id, table.html)
    ])
    assert warc.read_all(_archived(spark, [])).count() == 0


def test_lookup_reads_only_the_wanted_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    index = _archived(spark, PAGES)
    found = warc.lookup(index, ["http://A.example.org/x?q=1", "https://ü.org/%41 b\tc"]).collect()
    assert {r.page_id: bytes(r.payload).decode() if r.record_type == "response" else None for r in found} == {
        "1": None, "4": PAGES[3][2], "5": ""
    }


def test_archives_are_plain_gzip_records(spark):
    lines = warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string")).collect()
    for file in {line.file for line in lines}:
        with gzip.open(file.removeprefix("file:")) as archive:
            assert archive.read().count(b"WARC-Record-ID: ") == sum(line.file == file for line in lines)
