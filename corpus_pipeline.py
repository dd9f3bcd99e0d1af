"""A text corpus from raw documents to token ids, in stages that are each written before the next.

``run(spark, source_dir)`` takes ``documents`` of that folder through all stages. Every stage gets
what its predecessor kept; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import exact_dedup, near_dedup, source_mix, token_quality, word_bpe
from farebox.session import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return token_quality.keep_good(docs, token_quality.default_vocabulary())


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.keep_one(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their token ids and what these decode to."""
    return word_bpe.encode(docs, word_bpe.default_vocabulary())


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The encoded corpus. Each stage's result is kept as Parquet in the shared folder of the session."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
