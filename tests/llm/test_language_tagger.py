"""Forward-backward against all labellings, and languages of held-out and mixed texts."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from normcraft.llm import language_tagger
from tests.llm.cases import ODD_TEXTS, frame


def test_forward_backward_sums_over_all_labellings():
    rng = np.random.default_rng(3)
    scores, move = rng.normal(size=(9, 3)), rng.uniform(0.1, 2, (3, 3))
    begins = np.isin(np.arange(9), [0, 4, 5])
    single, pairs = language_tagger.forward_backward(scores, move, begins)
    expected, expected_pairs = np.zeros((9, 3)), np.zeros((9, 3, 3))
    for labels in itertools.product(range(3), repeat=9):
        weight = np.exp(sum(scores[t, k] for t, k in enumerate(labels)))
        weight *= np.prod([move[labels[t - 1], labels[t]] for t in range(1, 9) if not begins[t]])
        for t, k in enumerate(labels):
            expected[t, k] += weight
            expected_pairs[t, labels[t - 1], k] += weight
    assert np.allclose(single, expected / expected.sum(axis=1, keepdims=True))
    inner = ~begins
    assert np.allclose(pairs[inner], (expected_pairs / expected_pairs.sum(axis=(1, 2), keepdims=True))[inner])


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(documents):
    return language_tagger.fit(documents.filter("doc_id % 4 <> 2"))


def test_held_out_accuracy(documents, model):
    held_out = documents.filter("doc_id % 4 = 2 AND lang IS NOT NULL AND length(text) > 50")
    found = language_tagger.identify(held_out, model).withColumnRenamed("lang", "found").join(held_out, "doc_id")
    assert found.agg(F.avg((F.col("found") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_switches_are_found_word_by_word(spark, documents, model):
    rows = documents.filter("doc_id % 4 = 2 AND lang IS NOT NULL AND length(text) BETWEEN 1000 AND 5000").select("lang", "text").collect()
    rng, mixed, truth = random.Random(5), [], []
    for i in range(40):  # made-up texts that switch language every 20 words
        parts = [(r.lang, [w for w in r.text.split() if w.isalpha()][:20]) for r in rng.sample(rows, 4)]
        mixed.append((i, " ".join(w for _, words in parts for w in words)))
        truth.append([lang for lang, words in parts for _ in words])
    found = {r.doc_id: [run.lang for run in r.runs for _ in range(run.words)] for r in language_tagger.identify(frame(spark, mixed), model).collect()}
    right = [a == b for i, labels in enumerate(truth) for a, b in zip(labels, found[i], strict=True)]
    assert np.mean(right) > 0.9


def test_odd_texts(spark, model):
    docs = frame(spark, list(enumerate([*ODD_TEXTS, "12 + 3 🙂", "é"])))
    found = {r.doc_id: r for r in language_tagger.identify(docs, model).collect()}
    assert len(found) == len(ODD_TEXTS) + 2
    unknown = {i for i, r in found.items() if r.lang == "und"}
    assert unknown == {0, 1, 2, len(ODD_TEXTS)} and all(found[i].score == 0 and found[i].runs == [] for i in unknown)
    assert all(0 < found[i].score <= 1 for i in found.keys() - unknown)


def test_texts_do_not_affect_each_other(model):
    import pyarrow as pa

    texts = ["the thing is that", "le les une", "x", None, "der die das und"]
    together = language_tagger.label_words(model, pa.array(texts)).to_pylist()
    for text, row in zip(texts, together):
        alone = language_tagger.label_words(model, pa.array([text], pa.string())).to_pylist()[0]
        assert alone["lang"] == row["lang"] and alone["score"] == pytest.approx(row["score"], abs=1e-5)


def test_nothing_to_learn_from(spark):
    docs = frame(spark, [(1, "some text")]).withColumn("lang", F.lit(None).cast("string"))
    unlearned = language_tagger.fit(docs)
    assert language_tagger.identify(docs, unlearned).select("lang", "score").collect() == [("und", 0.0)]
    one = language_tagger.fit(docs.withColumn("lang", F.lit("en")))
    assert language_tagger.identify(docs, one).first().lang == "en"
