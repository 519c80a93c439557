"""From raw documents to token ids in five stages.

Each stage takes (spark, docs, base_dir), with ``docs`` being all that its predecessor
kept, and returns a DataFrame that is stored before the next one starts:

1. quality: documents the compression classifier rejects go
2. near_duplicates: one document of each group of similar texts stays
3. decontamination: documents with a benchmark passage go
4. personal_data: personal data in the texts is replaced by its kind
5. tokens: SentencePiece ids of every document

Defined cases: a missing text is treated as an empty one, so it is similar to nothing,
holds no benchmark passage and encodes to no ids; the classifier alone decides whether it
stays. Of repeated rows one stays. Empty tables give an empty result, and without labels
of both kinds every document gets the same score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normcraft.llm import benchmark_index, compression_classifier, jobs, personal_data, sentencepiece_codec, similarity_join
from normcraft.llm.storage import materialize
from normcraft.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    model = jobs.quality_model(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return docs.filter(compression_classifier.scorer(model)("text") >= jobs.KEEP_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return similarity_join.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return benchmark_index.keep_clean(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return personal_data.scrub(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return sentencepiece_codec.encode(docs, jobs.tokenizer_model())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
