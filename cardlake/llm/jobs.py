"""Corpus jobs over a folder of tables, with the documented defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm import decontamination, html_text, jaccard_join, language_id, mixture, passages, quality_rules, repeated_bytes, term_search, token_files
from cardlake.tables import read


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    return language_id.document_languages(read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read(spark, root, "pages"))


def token_files_content(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token ids and list what the files hold."""
    return token_files.tokenized(read(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing strings of 200 bytes that occur elsewhere leaves of every document."""
    return repeated_bytes.without_repeats(read(spark, root, "documents"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share, small edits included."""
    return passages.shared_passages(read(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.jaccard_components(read(spark, root, "documents"))


def test_items_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, edited copies included."""
    return decontamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How much each document gives to a mix of the sources by weight."""
    return mixture.mix_sources(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document, with a line model learnt from labelled documents."""
    docs = read(spark, root, "documents")
    return quality_rules.quality_rules(docs, quality_rules.train_line_model(docs, read(spark, root, "labels")))


def documents_for_test_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return term_search.ranked_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
