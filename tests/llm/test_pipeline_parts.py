"""Helpers that several operators share."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from normcraft.llm import bitmap
from normcraft.llm.components import components
from normcraft.llm.words import split_words
from tests.llm.cases import ODD_TEXTS, WORD


def test_words_of_arrow_arrays():
    texts = pa.array(["skipped", *[t for t in ODD_TEXTS], "end", "start"]).slice(1)
    words = split_words(texts)
    for i, text in enumerate(texts.to_pylist()):
        found = [bytes(words.data[words.start[k]:words.end[k]]).decode() for k in words.text(i)]
        assert found == WORD.findall(text or "")
    assert len(set(words.prints.tolist())) == len({w for t in texts.to_pylist() for w in WORD.findall(t or "")})


def test_components_of_chains_and_stars(spark):
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(0, 60) if i % 20] + [(100, 100 + i) for i in range(30)] + [(5, 5)]
    edges = [e if rng.random() < 0.5 else e[::-1] for e in edges]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    label = {n: n for e in edges for n in e}
    while any(label[a] != label[b] for a, b in edges):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert found == {n: c for n, c in label.items() if n != c}


def test_bitmap_finds_every_member(spark):
    members = spark.range(2000).select(F.xxhash64("id").alias("h"))
    hashes = members.toPandas().h.to_numpy()
    found = bitmap.build(members, "h")
    assert bitmap.contains(found, hashes).all()
    assert bitmap.contains(found, hashes * 3 + 1).mean() < 0.01
