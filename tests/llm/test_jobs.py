"""Jobs over a small landed table of made-up documents, digests included."""

import hashlib
import zlib

import pytest

from normcraft.llm import jobs

SHARED = " ".join(f"w{i}" for i in range(40))
DOCS = [(1, f"own start {SHARED}"), (2, f"{SHARED}  own end"), (3, "mail a.b@example.org now"), (4, None), (5, "one\ntwo\n")]
ITEMS = [("b1", "W3 w4 w5 w6 w7 w8 w9 w10 w11 w12"), ("b2", "not there")]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    spark.createDataFrame(DOCS, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_passages(spark, base):
    found = _by_id(jobs.remove_repeated_passages(spark, base))
    assert {i: (r.n_words, r.n_removed, r.kept_sha256) for i, r in found.items()} == {
        1: (42, 40, _sha("own start")), 2: (42, 40, _sha("own end")), 3: (3, 0, _sha("mail a.b@example.org now")),
        4: (0, 0, _sha("")), 5: (2, 0, _sha("one two")),
    }


def test_benchmark_leaks(spark, base):
    found = _by_id(jobs.find_benchmark_leaks(spark, base))
    assert {i: (r.n_hit, r.n_items, r.items_sha256, r.contaminated) for i, r in found.items()} == {
        i: (10, 1, _sha("b1"), True) if i < 3 else (0, 0, _sha(""), False) for i in range(1, 6)
    }


def test_personal_data(spark, base):
    found = _by_id(jobs.find_personal_data(spark, base))
    assert {i: (r.n_email, r.base_sha256) for i, r in found.items()} == {
        i: (1, _sha("email:5:20")) if i == 3 else (0, _sha("")) for i in range(1, 6)
    }


def test_shards(spark, base):
    found = _by_id(jobs.shard_documents(spark, base))
    assert {i: (r["size"], r.text_crc32) for i, r in found.items()} == {
        i: (len(text or "") + 16, zlib.crc32((text or "").encode())) for i, text in DOCS
    }


def test_infilling_examples_restore(spark, base):
    found = _by_id(jobs.rearrange_for_infilling(spark, base))
    assert {i: r.restored_sha256 for i, r in found.items()} == {i: _sha(text or "") for i, text in DOCS}
    assert found[4].form == "plain" and found[5].n == 2
