"""A training corpus from raw documents: clean, deduplicate, decontaminate, mask and mix.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the ``documents`` table of a folder. Each
stage takes ``(spark, docs, tables_dir)``; its result is written as Parquet and read back as the
next stage's documents, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.decontamination import without_benchmarks
from seatwise.llm.personal_data import mask_personal_data
from seatwise.llm.quality_rules import clean_documents
from seatwise.llm.set_join import distinct_documents
from seatwise.llm.source_mixing import mixed_documents
from seatwise.llm.staging import staged


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that their sources repeat."""
    return _with_length(clean_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word shingles."""
    return distinct_documents(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without_benchmarks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _with_length(mask_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose how many copies of each document the corpus takes, so that sources meet their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("personal data", mask),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus made from the ``documents`` table: its columns and ``copies``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
