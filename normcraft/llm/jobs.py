"""Corpus jobs: each applies one operator to a whole landed table.

Every job is a function of (spark, base_dir) that reads ``<base_dir>/<table>.parquet``.
Where an operator returns texts or spans, the job reports their digests, so results of
different runs can be compared without keeping the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normcraft.llm import (
    benchmark_index,
    compression_classifier,
    fill_in_middle,
    histogram_shards,
    language_tagger,
    personal_data,
    quality_rules,
    repeated_passages,
    sentencepiece_codec,
    similarity_join,
    url_filter,
    warc,
)
from normcraft.sources.tables import table_path

SHARDS = 40
KEEP_SCORE = 0.3
TOKENIZER_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def judge_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures and rule verdict of every document."""
    return quality_rules.judge(_table(spark, base_dir, "documents"))


def filter_urls(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL.

    ``vocabulary_path`` names a Parquet table of terms and weights to use in place of the
    built-in vocabulary.
    """
    vocabulary = url_filter.read_vocabulary(spark.read.parquet(vocabulary_path)) if vocabulary_path else url_filter.VOCABULARY
    return url_filter.judge(_table(spark, base_dir, "pages"), vocabulary=vocabulary)


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder, by default that named by TOKENIZER_DIR."""
    return sentencepiece_codec.load_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece token ids of every document."""
    return sentencepiece_codec.encode(_table(spark, base_dir, "documents"), tokenizer_model())


def join_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return similarity_join.find_similar(_table(spark, base_dir, "documents")).drop("row_key")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, index the archives and read each record back."""
    pages = _table(spark, base_dir, "pages")
    index = warc.build_index(warc.write_archives(pages))
    id_type = pages.schema["page_id"].dataType
    return warc.read_all(index).select(
        F.col("page_id").cast(id_type), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(id_type)
    )


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from every document as repeated, and the digest of the rest."""
    cut = repeated_passages.remove_repeats(_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, shards being near equal in bytes."""
    placed = histogram_shards.shard(_table(spark, base_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", histogram_shards.size_of(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return personal_data.find(_table(spark, base_dir, "documents")).select(
        "doc_id", *map(count, personal_data.BASE_KINDS),
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark phrases, and the items they are from."""
    found = benchmark_index.find_contamination(
        _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), slack=2
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> compression_classifier.Model:
    """Classifier learnt from the labels outside the held-out fifth."""
    return compression_classifier.fit(docs, labels.filter(~_held_out()))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = _table(spark, base_dir, "documents")
    model = quality_model(docs, _table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), compression_classifier.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_tagger.fit(docs.filter(~held_out))
    return language_tagger.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )


def rearrange_for_infilling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cuts of every document's fill-in-the-middle example, and digests of it and of the text restored from it."""
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return fill_in_middle.transform(_table(spark, base_dir, "documents")).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
