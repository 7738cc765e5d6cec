"""The operators of this subpackage applied to a folder of tables.

Each function takes ``(spark, source_dir)`` and returns the operator's result
for every row of the table it is meant for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vintagelab.llm import contamination, divergence, licenses, neardup, perplexity, pieces, privacy, quality, repeats, topk, toxicity, urls


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.license_report(_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return topk.nearest_report(_table(spark, source_dir, "embeddings"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document the benchmark's items cover."""
    return contamination.contamination_report(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    return toxicity.toxicity_report(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deciding filter rule of every page's URL."""
    return urls.url_report(_table(spark, source_dir, "pages"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeats.repeats_report(_table(spark, source_dir, "documents"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return neardup.link_near_copies(_table(spark, source_dir, "documents"))


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary."""
    return pieces.encoded_corpus(_table(spark, source_dir, "documents"), piece_model())


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probabilities of every document under an n-gram model of the corpus."""
    return perplexity.perplexity_report(_table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that reveal it."""
    return privacy.privacy_report(_table(spark, source_dir, "documents"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.source_divergence(_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return quality.quality_report(_table(spark, source_dir, "documents"))
