"""Each operator applied to the saved tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingframe.llm import (decontaminate, divergence, line_dedup, mixing, near_dedup, paragraphs, quality,
                             token_counts, token_files, toxicity, warc)
from filingframe.session import fresh_dir
from filingframe.sources.tables import read_table


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    vocabulary = token_counts.read_vocabulary(token_counts.default_vocabulary_path())
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated toxicity of every document, with a fifth of the labels held out."""
    return toxicity.toxicity_with_holdout(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the training mix takes of every document, and when."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document under three-word shingles and a similarity of 85%."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.benchmark_matches(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts, perplexity and verdict of every document."""
    return quality.quality(read_table(spark, tables_dir, "documents"))


def passages_to_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that an earlier document holds too."""
    return paragraphs.repeated_passages(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    path = fresh_dir(spark, "llm", "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).filter("problem is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def lines_to_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that repeat an earlier line, exactly or within two edits."""
    return line_dedup.repeated_lines(read_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and every source's most typical terms."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files, read back from them."""
    path = fresh_dir(spark, "llm", "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path,
                                  token_files.default_tokenizer_path(), end_id=1, by_word=True)
    return token_files.read_token_files(spark, path)
