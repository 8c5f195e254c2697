"""Prepares a training corpus from a documents table, stage by stage.

Rules drop low-quality documents, copies and near-duplicates are reduced to one
document each, sources are mixed to target weights, and what remains is packed
into token sequences.  Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.llm.exact_dedup import unique_documents
from railpulse.llm.mixing import SOURCE_WEIGHTS, mixed_documents
from railpulse.llm.near_duplicates import without_near_duplicates
from railpulse.llm.packing import packed_documents
from railpulse.llm.quality_rules import good_documents
from railpulse.llm.tables import documents, stored

# A training corpus keeps one of all documents that have at least this percentage of their shingles in common.
NEAR_DUPLICATE_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; cutoffs come from the labels table."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return unique_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs, NEAR_DUPLICATE_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many words as before, from each source by its weight; documents can repeat or drop out."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in fixed-length token sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_copies),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents table under ``data_dir``; each result is stored before the next stage."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
