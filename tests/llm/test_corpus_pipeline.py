"""The corpus pipeline over small made-up tables, stage by stage and as a whole."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from normcraft.llm import jobs, sentencepiece_codec

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = ["river", "stone", "morning", "window", "letters", "garden", "paper", "silver", "winter", "harbour", "candle", "meadow"]
BAD = ["win$$$", "FREE!!", "click###", "cash%%%", "now!!!"]
LEAK = "the quick examiner asked seven pupils about one green lantern"


def _text(rng, words, count=60):
    return " ".join(rng.choice(words) for _ in range(count))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: _text(rng, GOOD if i % 3 else BAD) for i in range(300)}
    texts[901] = texts[1]  # a copy
    texts[902] = texts[2] + " more"  # a near copy
    texts[903] = f"{_text(rng, GOOD)} {LEAK} {_text(rng, GOOD)}"
    texts[904] = f"{_text(rng, GOOD)} write to jane@example.org today"  # a made-up address
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    rows += [(905, None, None, None, None), (906, "", "en", "web", 0), rows[4]]  # missing, empty and repeated
    tables = {
        "documents": spark.createDataFrame(rows, SCHEMA),
        "labels": spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("b1", LEAK), ("b2", None)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stages_keep_clean_documents_once(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, base), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    good = {i for i in range(300) if i % 3}
    assert set(kept["quality"]) - {905, 906} == good | {901, 902, 903, 904}
    assert set(kept["near_duplicates"]) - {905, 906} == good | {903, 904} and len(kept["near_duplicates"]) == len(set(kept["near_duplicates"]))
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {903}
    assert kept["personal_data"] == kept["decontamination"]
    scrubbed = docs.filter("doc_id = 904").first()
    assert "jane@example.org" not in scrubbed.text and scrubbed.n_chars == len(scrubbed.text)

    tokens = corpus_pipeline.run(spark, base)
    decoded = tokens.select("doc_id", sentencepiece_codec.decode(jobs.tokenizer_model(), F.col("token_ids")).alias("text"))
    assert {r.doc_id: r.text for r in decoded.collect()} == {r.doc_id: r.text or "" for r in docs.collect()}


def test_empty_tables_give_an_empty_result(spark, base, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
