"""Cleans a corpus for training, stage by stage, and encodes and decodes what is left.

``STAGES`` names each stage with its function of (spark, documents, source folder).
Every stage's documents are stored before the next one reads them. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import decontamination, encoding, quality_classifier, quality_rules, similarity_join
from starloom.llm.jobs import read_table
from starloom.session import run_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the classifier finds good; it learns from the source's labelled documents."""
    return quality_classifier.keep_good(docs, read_table(spark, source_dir, "labels"),
                                        read_table(spark, source_dir, "documents"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return similarity_join.keep_one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, source_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document left, and the text they decode to."""
    return encoding.encode_documents(docs, decode=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is kept in a run folder."""
    root = run_folder(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{root}/{step}")
        docs = spark.read.parquet(f"{root}/{step}")
    return docs
