"""From raw documents to token ids: the stages of the training-data pipeline.

Each stage takes ``(spark, docs, source_dir)`` with what the stage before it kept,
and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagelab.llm.contamination import without_contaminated
from vintagelab.llm.neardup import one_of_each_group
from vintagelab.llm.pieces import encode_texts
from vintagelab.llm.privacy import sanitised
from vintagelab.llm.queries import piece_model
from vintagelab.llm.tables import stored
from vintagelab.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return without_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it generalised."""
    return sanitised(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents as token ids, with the columns that describe them."""
    return encode_texts(docs, piece_model(), ["doc_id", "lang", "source"]).select("row.*", "ids", "exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline_{name}")
    return docs
