"""Corpus jobs over a folder of tables: each reads its tables whole and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.llm import chat, line_duplicates, long_repeats, main_text, mixing, near_duplicates, neighbours, packing, prefix_counts, toxicity
from tremorlake.sources.tables import read_table


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learnt from the labels table."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def remove_long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 20 words that occur earlier are removed."""
    return long_repeats.remove_repeats(read_table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token counts of all documents, and which are longer than 2048 tokens."""
    return prefix_counts.token_counts(read_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one that stays marked."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that sources reach shares of 1 : 2 : 3, repeating."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier line repeats."""
    return line_duplicates.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return chat.repair_conversations(read_table(spark, tables_dir, "conversations"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
