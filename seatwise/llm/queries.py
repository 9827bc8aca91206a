"""The training-data operations applied to the tables of a folder.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables ``documents``,
``pages`` and ``benchmark`` there in full, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.decontamination import find_contamination
from seatwise.llm.licence_scan import scan_licences
from seatwise.llm.page_text import extract_pages
from seatwise.llm.personal_data import find_personal_data
from seatwise.llm.quality_rules import apply_quality_rules
from seatwise.llm.secret_scan import default_ranks_file, find_secrets
from seatwise.llm.set_join import similar_documents
from seatwise.llm.source_mixing import mix_sources
from seatwise.llm.staging import staged
from seatwise.llm.token_counts import default_model_file, token_counts
from seatwise.llm.vector_codes import compress_vectors
from seatwise.llm.warc import mark_revisits, read_warc, write_warc
from seatwise.session import fresh_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts(_table(spark, tables_dir, "documents"), default_model_file(), limit=4096)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, pages with a known payload as revisits, and list what the archives hold."""
    pages = _table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"))
    prefix = "urn:page:"
    manifest = staged(write_warc(mark_revisits(pages), fresh_folder(spark, "warc"), prefix), "warc-manifest")
    records = read_warc(spark, manifest, with_payload=False)

    def page(column: str):
        return F.expr(f"substring({column}, {len(prefix) + 1})").try_cast("bigint")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "target_uri")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources share 1.5 times all words by weights 3, 1 and 2."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and similarity."""
    return find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape counts and quality verdict of every document."""
    return apply_quality_rules(_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return find_personal_data(_table(spark, tables_dir, "documents")).drop("found")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states."""
    return scan_licences(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their distinct 4-word shingles, directly or through others."""
    return similar_documents(_table(spark, tables_dir, "documents"), n=4, percent=85)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of credentials and random keys in every document."""
    return find_secrets(_table(spark, tables_dir, "documents"), default_ranks_file()).drop("found")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 codebook entries, with its squared error."""
    return compress_vectors(_table(spark, tables_dir, "embeddings"))
