"""The corpus operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialgrid.llm import (collocations, hard_negatives as negatives, language_model, mixing, near_duplicates, packing, pii, quality_rules,
                           repeated_passages, top_search, toxicity, vector_duplicates, warc)
from trialgrid.sources.tables import read_table


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's archive record, after writing the pages to WARC files and reading those."""
    return warc.archive_pages(spark, read_table(spark, base_dir, "pages"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.pii_digest(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from every document."""
    return mixing.mix_by_source(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences that hold every document once."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of nearly equal texts that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def top_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vectors with the highest inner products for every hundredth vector."""
    return top_search.top_embeddings(read_table(spark, base_dir, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of almost parallel vectors that every vector belongs to."""
    return vector_duplicates.vector_duplicate_groups(read_table(spark, base_dir, "embeddings"))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a model learnt from six sevenths of them."""
    documents = read_table(spark, base_dir, "documents")
    return language_model.score_texts(documents, toxicity.remainder(7) != 2)


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return repeated_passages.repeat_digest(read_table(spark, base_dir, "documents"))


def corpus_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document, and whether to keep it."""
    return quality_rules.quality_verdicts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negatives that score nearly as high as the positives of every hundredth vector."""
    return negatives.mine_embeddings(read_table(spark, base_dir, "embeddings"))
