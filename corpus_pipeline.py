"""From raw documents to token ids of a training corpus, in five stages.

Each stage is a function of (spark, docs, sf_dir), where ``docs`` is what the stage
before it kept. All but the last return the columns of ``docs``, whatever further ones
it has; only the columns that a stage names below change. Documents with a null text go
at the first stage, as they have no letters. An empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.llm import bpe, language, mixing, repeats, shingle_join
from payline.llm.jobs import RANKS
from payline.operators.relational import materialize


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns a stage uses, and all others but the text in one struct, so that no name can clash."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"), *used)


def unpacked(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The ``columns`` from before :func:`packed`, in their order; ``changed`` gives new values."""
    old = lambda c: F.col("text") if c == "text" else F.col("_row")[c]
    return docs.select(*[changed.get(c, old(c)).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; give those without a language the predicted one."""
    found = language.identify(packed(docs, "doc_id", "text"), language.learn(docs)).where("lang_pred <> 'und'")
    return unpacked(found, docs.columns, lang=F.coalesce(F.col("_row.lang"), F.col("lang_pred")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest doc_id; of repeated rows, one."""
    grouped = shingle_join.similar_documents(docs)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    kept = packed(docs, "doc_id", "text").join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return unpacked(kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that repeat an earlier one; documents of which nothing is left go."""
    cut = repeats.remove_repeats(packed(docs, "doc_id", "text")).where("n_removed < n_bytes or n_bytes = 0")
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    cut = cut.withColumn("text", text)
    return unpacked(cut, docs.columns, n_chars=F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources in proportion to their weights."""
    mixed = mixing.mixed_documents(packed(docs, "doc_id", "source", "text"))
    return unpacked(mixed, docs.columns, n_chars=F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, by the rank file in TOKENIZER_DIR."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("similar_documents", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``sf_dir``'s documents; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
