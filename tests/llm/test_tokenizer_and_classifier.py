"""SentencePiece parity and round trips; held-out accuracy of the classifier."""

import os
import random
import struct

from pyspark.sql import functions as F

from normcraft.llm import compression_classifier, sentencepiece_codec
from tests.llm.cases import ODD_TEXTS, frame


def _model():
    return sentencepiece_codec.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_encoding_agrees_with_sentencepiece(spark):
    import sentencepiece

    rng = random.Random(6)
    parts = ["the", " ", "  ", "=", "--", "ee", "00", "é", "🙂", "\n", "▁", "<s>"]
    texts = ["".join(rng.choice(parts) for _ in range(40)) for _ in range(300)] + ODD_TEXTS
    reference = sentencepiece.SentencePieceProcessor(model_proto=_model())
    encoded = sentencepiece_codec.encode(frame(spark, list(enumerate(texts))), _model())
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == {i: reference.encode(t or "") for i, t in enumerate(texts)}


def test_decoding_restores_the_text(spark):
    encoded = sentencepiece_codec.encode(frame(spark, list(enumerate(ODD_TEXTS))), _model())
    decoded = encoded.select("doc_id", sentencepiece_codec.decode(_model(), F.col("token_ids")).alias("text"))
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def _field(number, value):
    """One protobuf field of a made-up model."""
    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, float):
        return varint(number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number * 8) + varint(value)
    return varint(number * 8 + 2) + varint(len(value)) + value


def test_unigram_models_agree_too():
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    pieces += [("▁", -3.0, 1), ("a", -3.5, 1), ("b", -3.6, 1), ("c", -4.1, 1), ("ab", -4.0, 1), ("▁ab", -4.5, 1), ("bc", -5.0, 1), ("▁a", -5.2, 1)]
    model = b"".join(_field(1, _field(1, p.encode()) + _field(2, s) + _field(3, k)) for p, s, k in pieces)
    model += _field(2, _field(3, 1) + _field(35, 1)) + _field(3, _field(1, b"identity") + _field(3, 1) + _field(4, 1) + _field(5, 1))
    texts = ["", "ab", "abc  ab cab", " a b ", "aé b", "bcbcab abab"]
    assert sentencepiece_codec.check_parity(model, texts) == []


def test_classifier_is_right_on_texts_it_has_not_seen(spark):
    rng = random.Random(7)
    good, bad = ["river", "stone", "morning", "window", "letters"], ["win$$$", "FREE!!", "click###", "cash%%%", "now!!!"]
    made = [(i, " ".join(rng.choice(good if i % 3 else bad) for _ in range(rng.randint(20, 80)))) for i in range(900)]
    docs = frame(spark, made + [(9001, None), (9002, "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(9001, None)], "doc_id long, quality int")
    model = compression_classifier.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", compression_classifier.scorer(model)("text").alias("s")).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(600, 900)) >= 297
    assert 0 <= scores[9001] == scores[9002] <= 1


def test_one_label_or_none_gives_a_constant(spark):
    docs = frame(spark, [(1, "a"), (2, None)])
    for labels, low, high in (([], 0.49, 0.51), ([(1, 1)], 0.9, 1), ([(1, 0)], 0, 0.1)):
        model = compression_classifier.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert all(low <= r[0] <= high for r in docs.select(compression_classifier.scorer(model)("text")).collect())
