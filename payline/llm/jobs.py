"""The operators applied to the tables of a folder, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payline.llm import (
    alignment,
    bpe,
    fill_middle,
    hidden_markov,
    language,
    licenses,
    mixing,
    neighbours,
    page_text,
    repeats,
    shingle_join,
)

RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return language.predicted_languages(_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return shingle_join.similar_documents(_table(spark, base_dir, "documents"))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return licenses.license_labels(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mixing.taken_words(_table(spark, base_dir, "documents"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbours.hundredth_neighbours(_table(spark, base_dir, "embeddings"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return hidden_markov.document_scores(_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeats.repeat_digests(_table(spark, base_dir, "documents"))


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``tokenizer_dir`` holds the rank file; the environment variable TOKENIZER_DIR names it by default."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return bpe.round_trip_digests(_table(spark, base_dir, "documents"), ranks)


def tokenizer_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``tokenizer_dir`` holds both vocabularies; the environment variable TOKENIZER_DIR names it by default."""
    return alignment.alignment_statistics(_table(spark, base_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def fill_middle_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_middle.rearranged_digests(_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_text.page_texts(_table(spark, base_dir, "pages"))
